import numpy as np
import pytest

DOCS = "doc_id long, text string, lang string, id string, row string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from {doc_id: text}, with extra columns whose names operators also use."""
    return lambda texts, langs=None: spark.createDataFrame([(i, t, (langs or {}).get(i), "x", "y") for i, t in texts.items()], DOCS)


@pytest.fixture()
def prose():
    """A function that makes up a text of so many distinct-looking words."""
    rng = np.random.default_rng(5)
    return lambda n: " ".join("".join(rng.choice(list("aeiolnrst"), 6)) for _ in range(n))
