"""Helpers for building small test corpora and inspecting query plans. All texts are synthetic."""

import random
import re

import duckdb

from campaign_engine.frames import create_local_df
from campaign_engine.llm.tables import REQUIRED_COLUMNS

EDGE_CASE_TEXTS = [None, "", " \t\n\v\f\r ", "x", "\x00", "a b c", "😀 𝔘 é ΣΑΣ İß"]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, n_words):
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ba ke lo mi nu ra se ti vo za".split()
    words = [
        (
            rng.choice(["the", "of", "and", "to"])
            if position % 4 == 0
            else "".join(rng.choices(syllables, k=3)) + "." * (position % 10 == 9)
        )
        for position in range(n_words)
    ]
    return " ".join(words)


def documents(spark, texts, extra=()):
    """Build a documents DataFrame with ids from 0 and a constant column (7) per `extra` name."""
    rows = [(doc_id, text, *[7] * len(extra)) for doc_id, text in enumerate(texts)]
    columns = ["doc_id bigint", "text string", *(f"`{name}` int" for name in extra)]
    return create_local_df(spark, rows, ", ".join(columns))


def by_id(frame):
    """Collect the rows as dictionaries, sorted by `doc_id`."""
    return frame.toArrow().sort_by("doc_id").to_pylist()


def fetch_duckdb_rows(corpus_dir, query):
    connection = duckdb.connect()
    for name in REQUIRED_COLUMNS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection.execute(query).fetchall()


def get_physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(frame):
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(frame)))


def get_shuffle_schemas(frame):
    """Return the schema string of each shuffle in the plan. `frame` must not have run yet."""
    stack = [frame._jdf.queryExecution().executedPlan()]
    schemas = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.initialPlan())
        elif node.nodeName() == "Exchange":
            schemas.append(node.schema().catalogString())
    return schemas
