import os

import pytest

from keyline.llm.vocabulary import load_vocabulary

LONG = "word and another, " * 4000
#: Invented texts: odd white space, special strings, junk, repeats and a very long one.
TEXTS = [
    None, "", " ", "a", "Hello  world\n\n done. ", "tab\t x  \n y\x1c!\x1c!", "é̩ 中文 🙂 don't WON'T 12345", "<|endoftext|> a <|endoftext|>b  <|endoftext|>",
    "x" * 3000, "▁marked ▁▁ text▁", "nul\0 byte  \0", "　wide  spaces \xa0", LONG, "same text twice", "same text twice",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with odd texts and columns whose names clash with those of results."""
    rows = [(i, t, "lang", 7, "kept") for i, t in enumerate(TEXTS)] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string, score int, ids string")


@pytest.fixture(scope="session")
def vocabulary(spark):
    return lambda name: load_vocabulary(spark, name)


@pytest.fixture(scope="session")
def vocabulary_path():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
