"""Text preprocessing for language-model training.

``toxicity``      score documents by how well two zstandard dictionaries compress them
``importance``    select documents that resemble a target corpus
``secrets``       detect credentials and their associated weak matches
``line_dedup``    deduplicate lines within one edit of an earlier line
``jaccard``       cluster documents by word shingle overlap
``fingerprints``  compute fingerprints that are sensitive to word order
``neighbours``    find nearest neighbours of embeddings
``quotations``    reconstruct conversations from quoted text in messages
``mixing``        reweight sources by temperature
``packing``       pack token ids into fixed-length sequences
``queries``       run each of these on a directory of Parquet tables

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

from cohortflow.llm import tasks

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(tasks)
