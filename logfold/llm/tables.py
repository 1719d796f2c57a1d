"""Input table definitions for the corpus operators."""

from logfold.sources.datasets import Dataset

DOCUMENTS = Dataset(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    costly_rows=True,
)
PAGES = Dataset("pages", "page_id BIGINT, url STRING, html STRING")
EMBEDDINGS = Dataset("embeddings", "vec_id BIGINT, embedding ARRAY<FLOAT>")
