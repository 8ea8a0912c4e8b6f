"""Small tables made up for the tests of this folder."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def rows(n=120, seed=3):
    """Documents with copies, near-copies, repeated lines, odd white space, NULLs, ties and one very long text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghiklmnorstuvzéß", k=rng.randint(1, 9))) for _ in range(400)]
    line = lambda low, high: " ".join(rng.choices(words, k=rng.randint(low, high)))
    shared = [line(9, 30) for _ in range(4)]
    made = []
    for i in range(n):
        text = "\n".join(rng.choice([line(1, 12), line(10, 60), rng.choice(shared)]) for _ in range(rng.randint(1, 7)))
        if made and i % 7 == 0:
            text = rng.choice(made)[1]
        if text and i % 11 == 0:
            text = text.upper() if i % 2 else text + " once"
        made.append((i * 37 % 997, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "b", "b", "Z", None]), len(text or "")))
    odd = [None, "", " \t\n", "a", "\x1c \xa0 x\r\ny", "one two", "<|endoftext|> x", line(5000, 6000)]
    made += [(1000 + i, text, "en", "b", None) for i, text in enumerate(odd)]
    return made


def documents(spark, made=None, extra=False):
    df = spark.createDataFrame(rows() if made is None else made, DOCUMENTS)
    if extra:  # columns whose names the operators use inside
        for name in ("size", "rank", "length", "keep_id", "fingerprint", "kept", "runs", "labelled_id", "score"):
            df = df.selectExpr("*", f"'x' AS {name}")
    return df.repartition(5)
