"""The analyses: one function per job, each taking a session and the input folder."""
