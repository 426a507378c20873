import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from campaign_engine.llm.stages import TOKENIZER_FILE
from campaign_engine.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    """The sample corpus documents, keyed by `doc_id`."""
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)
