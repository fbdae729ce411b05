import random

import pytest

WORDS = "river stone cloud lamp forest window paper train garden silver bridge morning".split()


def prose(seed, n=60):
    """Made-up text of n words for the tests."""
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(50)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Invented documents: copies, repeated rows, nulls in every column, empty and long texts."""
    base = prose(1)
    return [
        (1, base, "en", "a", 9), (1, base, "en", "a", 9), (2, base, None, "b", None), (3, base.replace("river", "River") + " end", "en", None, 1),
        (4, None, "en", "a", 0), (5, "", "en", "a", 0), (6, " \n\t ", "en", "a", 4), (7, "A.", "en", "a", 2), (None, prose(2), "en", "a", 3),
        (8, prose(3, 30_000), "en", "a", 5), (9, "\n".join([prose(4, 9)] * 3), "en", "a", 5), (10, "Ünïcode ́ 🙂 " + prose(5, 8), "en", "a", 5),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """The same with further columns whose names the operators use themselves."""
    docs = spark.createDataFrame(odd_rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.selectExpr("*", "1 as score", "'x' as lang_pred", "2 as host", "3 as lines", "4 as id", "5 as count", "6 as bucket", "7 as page", "8 as ids")
