"""vidlake: Spark jobs for a multi-channel video lake.

The library turns landed API response pages and flattened JSON Lines into
curated, de-duplicated and quality-checked Parquet tables, profiles
engagement, cleans and counts multilingual comment text, and runs
retrieval-augmented jobs (chunking, embedding, nearest-neighbour search,
prompt assembly, response parsing) over whole tables of questions.

Every operator is a function from DataFrames to DataFrames built on the
public PySpark DataFrame API, so Catalyst and adaptive execution choose the
physical plan.  Python runs on executors only where a user-supplied model,
encoder or separator-aware chunker is involved.
"""

__version__ = "0.1.0"
