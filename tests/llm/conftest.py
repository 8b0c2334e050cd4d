import pytest

from .texts import SCHEMA, prose


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, empty, null, repeated, very long and odd texts; columns whose names may clash."""
    texts = [prose(i, 40 + i) for i in range(60)]
    texts += [None, "", " ", "one", texts[3], texts[3], "a b c a b c x\na\na\n\n$ #\t|", prose(99, 30_000)]
    texts += ["it's 1½ “quoted” ١٢٣ naïve wide\x1cspace", "x" * 5_000, "MIT License, mit license"]
    sources = ["a", "b", None, "c"]
    return spark.createDataFrame([(i, t, sources[i % 4], "other", "other") for i, t in enumerate(texts)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
