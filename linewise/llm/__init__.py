"""Preparation of large text corpora for training: operators over tables of texts.

* ``credentials``     - find and redact credentials, linking those written in parts.
* ``toxicity``        - score texts with a learned, weighted lexicon.
* ``quality``         - rule-based counts and a likelihood-ratio test against trusted texts.
* ``similar_sets``    - link near copies by the Jaccard similarity of their word shingles.
* ``repeats``         - remove passages that already occur earlier in the corpus.
* ``decontamination`` - find benchmark passages inside training texts.
* ``page_text``       - main text of web pages, by differencing neighbouring pages of a host.
* ``chat_calls``      - link tool calls with their results and serialise them.
* ``packing``         - tokenise texts and pack them into fixed-length sequences.
* ``sharding``        - shuffle rows uniformly into shards of exact sizes.
* ``whitening``       - decorrelate embedding vectors and scale them to unit variance.
* ``token_alignment`` - how two vocabularies cut the same texts, and how usual each cut is.
* ``nearest_vectors`` - nearest neighbours of many query vectors by collision counting.
* ``queries``         - the operators applied to the tables of a folder.
"""
