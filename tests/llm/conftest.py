import random

import pytest

NAMES = "mira tolen varsu kelo ridan posta limer dovan sutek harno belix jorta nemu falo wister quand obra teluk genso pradi".split()


def prose(seed, words):
    """Made-up sentences of invented words."""
    pick = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(pick.sample(NAMES, 2)) if pick.random() < 0.5 else pick.choice(["the", "of", "and", "to", "in"])
        out.append(word + ("." if i % 12 == 11 else ""))
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, long and repeated texts, null and repeated ids, and columns named like added ones."""
    texts = [None, "", " \n\t ", "one", "two words", prose(1, 30), prose(1, 30), prose(2, 40_000), "É" * 5000, "a\0b  c\n\n d "]
    rows = [(i, text, "en", i, "x", 1.5, True) for i, text in enumerate(texts)]
    rows += [rows[5], rows[5], (5, prose(3, 60), None, None, None, None, None), (None, prose(4, 60), "en", 1, "x", 0.5, None), (None, None, *[None] * 5)]
    schema = "doc_id long, text string, lang string, size long, token string, score double, kept boolean"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")
