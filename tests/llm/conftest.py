import os

import pytest

from tidewater.llm.token_ids import read_ranks

# Workers that run this library's functions import it from here.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(autouse=True)
def importable_by_workers(spark):
    spark.sparkContext.environment["PYTHONPATH"] = ROOT


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def ranks(tokenizer_dir):
    return read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))


# Made up for the tests: null, empty and repeated texts and ids, a long text, and columns
# whose names the operators use themselves.
LONG = " ".join(f"word{i % 977} {i}" for i in range(40_000))
ODD_ROWS = [
    (1, "same text here, said twice over", "a", 1), (2, "same text here, said twice over", "b", 2),
    (3, None, None, None), (4, "", "x", 4), (5, LONG, "l", 5), (None, "no id at all", "n", 6),
    (7, "row seven", "r", 7), (7, "row seven", "r", 7), (8, "\n\n  \t", "w", 8), (9, "é́ 😀 ß\x1c İ", None, 9),
]
COLUMNS = "doc_id long, text string, kept string, row_key int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
