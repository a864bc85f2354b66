import pytest

WORDS = "alpha beta gamma delta the of and to in is red blue green stone river cloud tree".split()


@pytest.fixture(scope="session")
def made_texts():
    """Made-up documents: prose, copies, near-copies, empty, null, short and long texts."""
    import random

    pick = random.Random(5)
    prose = lambda n: " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n))
    texts = [prose(pick.randrange(1, 120)) for _ in range(60)]
    texts += [texts[0]] * 25 + [texts[1] + " end", texts[1] + " End", "", None, " ", "\n", "One", "é ñ Ü", prose(9000), "a  b \n c"]
    return list(enumerate(texts, 100))


@pytest.fixture(scope="session")
def made_documents(spark, made_texts):
    """The made-up texts as a table with extra columns whose names steps use themselves."""
    rows = [(i, t, "en", None, len(t) if t else None, "x", 3) for i, t in made_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, words string, row int")
