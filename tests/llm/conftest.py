import pytest

# Texts that are made up for the tests: ordinary, empty, NULL, repeated, in another script, and without words.
ODD_TEXTS = [
    (1, "The cat sat on the mat and the dog lay by the door of the old house all day long in the sun", "en", "b"),
    (2, "", "en", "a"), (3, None, None, None), (4, " \t\n ", "de", "a"), (5, "one", "en", "a"), (5, "one", "en", "a"),
    (None, "two words", "en", "b"), (7, "日本語 текст — ½ “quoted” <|endoftext|> #1", None, "c"),
    (8, "Der Hund und die Katze liegen in der Sonne vor dem alten Haus und schlafen den ganzen Tag bis zum Abend im Garten", "de", "b"),
    (9, "again and again " * 3000, "en", "a"),
]


@pytest.fixture
def odd(spark):
    """Documents with odd rows, and columns whose names operators use themselves."""
    rows = [(*r, "mine", "theirs") for r in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, copies string")


@pytest.fixture
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
