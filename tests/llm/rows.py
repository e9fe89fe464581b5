"""Documents invented for these tests: random words, copies, edits and odd rows."""

import random

WORDS = "the river stone of a Über and l'été walks 12 in green house, over; Night. token market runs éa to sea".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mix string"


def texts(count=60, seed=1):
    rng = random.Random(seed)
    made = [" ".join(rng.choice(WORDS) + rng.choice(["", "", "", str(rng.randrange(99))]) for _ in range(rng.choice([3, 60, 300])))
            for _ in range(count)]
    for i in range(0, count - 1, 6):
        made[i + 1] = made[i]
    for i in range(2, count - 1, 6):
        made[i + 1] = made[i] + " almost"
    return made


def documents(spark, extra=(), count=60):
    """Random documents, then NULL, empty, blank and repeated ones; ``mix`` is a column no operator knows."""
    odd = [None, "", " \t\n ", "one", "a b c", "x\ny\n\nx\n", *extra]
    rows = [(i, text, "en", [None, "b", "a", "ü"][i % 4], len(text or ""), "m") for i, text in enumerate(texts(count) + odd)]
    rows += [rows[0], rows[0], (None, "no id here", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
