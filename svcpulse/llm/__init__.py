"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to a folder of tables:

* ``mixing``        mix sources to target weights along a training curriculum
* ``near_vectors``  near-duplicate embeddings by an epsilon grid order join
* ``line_quality``  document quality from a conditional random field over lines
* ``token_files``   token-id files with a shared compression dictionary
* ``language``      language identification by error-correcting output codes
* ``licenses``      licence scan with a positional rare-word index
* ``bpe``           byte-pair encoding and decoding with a merge automaton
* ``rules``         learned quality rules, applied as Spark expressions
* ``near_texts``    near-duplicate texts by a chosen-path similarity join
* ``ngram_lm``      language-model scores from a compressed n-gram trie
* ``repeated_lines`` lines that an earlier document has too
* ``collocations``  phrases whose words belong together, from counters of following words
* ``infilling``     fill-in-the-middle examples

``textbytes`` (vectorised word and line scanning), ``frames`` (checkpoints, column
names, running totals) and ``components`` (connected components) are shared helpers.
"""
