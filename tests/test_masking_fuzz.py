"""Random lines put together from pieces whose masked forms are known."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from faultline.functions.masking import with_masking
from test_masking import CASES

# Made-up filler for the test that no rule touches, with letters and spaces of several scripts.
FILLER = ["down", "ERROR", "é", "e\u0301", "Ⅻ", "\U0001d400", "\U0001f600", "42", "_x", "жук"]
GAPS = [" ", "  ", "\t", "\r\n", "\u00a0", "\u3000", "\x1c", "\u2028"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=0, max_value=2**31))
def test_lines_of_known_pieces(spark, seed):
    rng = random.Random(seed)
    # A bare number after a key counts only when white space or a bracket follows, so that case is left out.
    pieces = [case for case in CASES if case[0] != '"n":42'] + [(word, word) for word in FILLER]
    lines = [rng.choices(pieces, k=rng.randint(1, 8)) for _ in range(400)]
    texts = ["".join(f"{raw}{rng.choice(GAPS)}~{rng.choice(GAPS)}" for raw, _ in line) for line in lines]
    df = spark.createDataFrame(list(enumerate(texts)), "i INT, message STRING")
    got = {r.i: r.sanitized for r in with_masking(df, "message").collect()}
    for i, line in enumerate(lines):
        assert got[i] == " ".join(f"{clean} ~" for _, clean in line), repr(texts[i])
