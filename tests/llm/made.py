"""Small documents made up for the tests, odd rows among them."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "der the wind of und a Stone river lamp Über green to four cloud table é night 7 paper glass".split()
SCHEMA = "doc_id long, text string, source string, id string, word long, label string, part int, component long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "er", "ly", "."]) for _ in range(words))


def texts(seed: int = 1) -> list[str | None]:
    """Plain, short, repeated, nearly repeated, very long, empty and missing texts."""
    rng = random.Random(seed)
    plain = [sentence(rng, rng.choice([3, 12, 40, 120])) for _ in range(60)]
    near = []
    for text in plain[:20]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    shared = "\n".join(f"{x}\nThis line stands at the foot of very many pages here\n{x[:9]}" for x in plain[20:23])
    footers = [f"{x}\n  THIS line stands at the foot of very many pages here \t" for x in plain[25:32]]
    return [*plain, *near, *plain[:10], shared, *footers, sentence(rng, 30_000), "", " \n\t ", None, "x\0y\r\n\n z", "\n" * 50]


def documents(spark: SparkSession, found: list[str | None] | None = None) -> DataFrame:
    """A table of the texts with other columns, whose names operators also use, and rows without an id or source."""
    found = texts() if found is None else found
    rows = [(i, text, None if i % 7 == 0 else f"src{i % 3}", "id", i, "label", 1, None) for i, text in enumerate(found)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """The same with rows that lack an id and rows that occur several times."""
    rows = documents(spark)
    nameless = spark.createDataFrame([(None, text, None, None, None, None, None, None) for text in texts()[:3] + [None]], SCHEMA)
    return rows.union(rows.limit(5)).union(rows.limit(5)).union(nameless)
