"""Preparing text corpora for language-model training.

Each module holds one operation on tables of documents, pages or
conversations; ``queries`` applies them to the stored tables.

* ``jaccard``      - groups of documents with similar word n-gram sets
* ``packing``      - token sequences of fixed length with little padding
* ``licenses``     - licence notices found by bigram overlap
* ``lines``        - removal of lines that many documents share
* ``preferences``  - chosen/rejected conversation pairs as masked examples
* ``toxicity``     - scores from a learned lexicon, misspellings included
* ``warc``         - web archives with one gzip member per record
* ``idfiles``      - compressed files of token ids
* ``exact``        - removal of identical texts against earlier deliveries
* ``contamination`` - benchmark passages inside documents
* ``privacy``      - personal data found and masked, loosely written too
* ``repeats``      - stretches that repeat a sequence of words
* ``negatives``    - hard negatives for contrastive training
"""
