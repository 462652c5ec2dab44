"""Steps that walk a key's rows: whole chunks at once, with the same result for any cut into chunks."""

import json
import math
import random

import pandas as pd
import pytest

from fillwise.catalog import Feature
from fillwise.operators.information_gain import InformationGain

FEATURES = [Feature("x", 0, "numeric", 1.0), Feature("c", 1, "categorical", 2.0), Feature("b", 2, "boolean", 0.0)]


def made_rows(n: int, seed: int = 3) -> pd.DataFrame:
    draw = random.Random(seed)

    def some(value):
        return None if draw.random() < 0.2 else value
    return pd.DataFrame({
        "seq": range(n), "y": [some(draw.choice("pqr")) if i > 9 else None for i in range(n)],
        "v_x": pd.Series([some(draw.random() * 1.4 - 0.2) for _ in range(n)], dtype="float64"),
        "v_c": [some(draw.choice(["u", "v", "w"])) for _ in range(n)],
        "v_b": pd.Series([some(float(draw.random() < 0.5)) for _ in range(n)], dtype="float64")})


def in_chunks(step, rows: pd.DataFrame, size: int) -> pd.DataFrame:
    state, parts = None, []
    for at in range(0, len(rows), size):
        part, state = step(("k",), rows[at:at + size].reset_index(drop=True), state)
        state = json.loads(json.dumps(state))
        parts.append(part)
    return pd.concat(parts, ignore_index=True)


def token(name, v):
    if v is None or v != v:
        return None
    return min(max(math.floor(v * 10), -1), 10) if name == "v_x" else v


def predicted_by_hand(rows: pd.DataFrame, block: int) -> list:
    out = []
    for at in range(len(rows)):
        past = rows[:at // block * block]
        past = past[past.y.notna()]
        best = None
        for label in sorted(past.y.unique()):
            own = past[past.y == label]
            score = math.log((len(own) + 1) / (len(past) + past.y.nunique()))
            for name in ("v_x", "v_c", "v_b"):
                t = token(name, rows[name][at])
                if t is not None:
                    seen = [s for s in (token(name, v) for v in own[name]) if s is not None]
                    variety = {token(name, v) for v in past[name]} - {None}
                    score += math.log((seen.count(t) + 1) / (len(seen) + len(variety) + 1))
            if best is None or score >= best[0] - 1e-12:
                best = (score, label)
        out.append(best and best[1])
    return out


@pytest.mark.parametrize("kind", [InformationGain])
def test_kept_merits_equal_those_of_a_window_counted_anew(kind):
    window = kind(FEATURES, 20)
    for row in made_rows(300).astype(object).itertuples():
        values = [None if v is None or v != v else v for v in (row.v_x, row.v_c, row.v_b)]
        window.add(row.y or "none", values if row.seq % 7 else [None, f"once {row.seq}", None])
        assert window.merits() == pytest.approx(kind(FEATURES, 20, window.dump()).merits(), abs=1e-11)
    assert all(len(slots) <= 41 for slots in getattr(window, "slots", []))
