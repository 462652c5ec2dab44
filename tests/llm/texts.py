"""Made-up words and rows for the corpus tests."""

import random
import re


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(n))


def rows(spark, values: list[tuple], schema: str):
    return spark.createDataFrame(values, schema).repartition(3)
