import random

import pytest
from pyspark.sql import functions as F

from haulcheck.llm.tokens import share_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_texts(seed=1, n=60):
    """Made-up documents: random words, copies, near copies, shared passages, and odd texts."""
    r = random.Random(seed)
    words = ["".join(r.choices("aeioulnrst", k=r.randint(1, 7))) for _ in range(400)]
    text = lambda k: " ".join(r.choices(words, k=k))
    passage = text(70)
    out = [None, "", " \n\t ", "one", "One two", "ä ß x   y", "a b c " * 40, text(6000), "word " * 70]
    while len(out) < n:
        kind, t = r.random(), text(r.randint(20, 260))
        if kind < 0.2 and out[-1]:
            t = out[-1]
        elif kind < 0.4 and out[-1]:
            old = out[-1].split(" ")
            old[r.randrange(len(old))] = "changed"
            t = " ".join(old)
        elif kind < 0.6:
            t = f"{t}\n{passage}\n{text(30)}"
        out.append(t)
    r.shuffle(out)
    return out


def documents(spark, texts, **more):
    rows = [(i, t, "en", [None, "a", "b", "b", "ü"][i % 5], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def texts():
    return invented_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    return documents(spark, texts).cache()


@pytest.fixture(scope="session")
def untidy_docs(docs):
    """All documents twice, and all of them again without an id."""
    return docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long"))).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def byte_tokenizer(spark):
    return share_tokenizer(spark, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer(spark):
    return share_tokenizer(spark, "word_bpe_49k.json")
