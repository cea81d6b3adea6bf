import subprocess
import sys

import pytest

HELD = """
import re
import pyarrow as pa
from blotter.llm.memory import returns_memory

def private():
    return int(re.search(r"Private_Dirty: +(\\d+)", open("/proc/self/smaps_rollup").read())[1]) // 1024

def step(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([text + "!" for text in batch.column(0).to_pylist()])], ["text"])

def texts():
    for _ in range(3):
        yield pa.RecordBatch.from_arrays([pa.array(["word " * 600] * 10_000)], ["text"])

for wrapped in (returns_memory(step), returns_memory(step), step):  # the first also loads code
    before = private()
    for batch in wrapped(texts()):
        del batch
    print(private() - before)
"""


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_memory_is_returned_when_a_task_ends():
    _, returned, held = map(int, subprocess.run([sys.executable, "-c", HELD], capture_output=True, text=True, check=True).stdout.split())
    assert returned < 10 and held > returned + 20
