"""Single texts that hold very much personal data or very many notices, all made up for the tests."""

from __future__ import annotations

import time

from mirrorlens.llm import license_scan, pseudonyms


def _luhn(number: str) -> str:
    digits = [int(d) for d in reversed(number)]
    total = sum(d if i % 2 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits))
    return number + str(-total % 10)


def _replaced(spark, text):
    start = time.monotonic()
    row = pseudonyms.pseudonymise(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").select("text", "n_replaced").first()
    return row["text"], row["n_replaced"], time.monotonic() - start


def test_an_address_with_very_many_dots(spark):
    text, n, _ = _replaced(spark, "write to someone@" + "a." * 100_000 + "org today")
    assert n == 1 and text.startswith("write to ") and text.endswith("@mail.invalid today")


def test_very_many_card_numbers(spark):
    cards = [_luhn(f"4{i:014}") for i in range(10_000)]
    text, n, seconds = _replaced(spark, "card " + " or ".join(cards) + ".")
    new = text.removeprefix("card ").removesuffix(".").split(" or ")
    assert n == len(set(new)) == len(cards) and not set(new) & set(cards)
    assert all(_luhn(c[:-1]) == c for c in new)
    assert seconds < 60


def test_very_many_license_notices_in_one_text(spark):
    notice = license_scan.NOTICES["GPL-or-later"]
    text = "".join(f"file {i} {notice}. " for i in range(5_000)) + "Released under the MIT License."
    rows = spark.createDataFrame([(1, text), (None, notice), (None, "Released under the MIT License."), (2, ""), (3, None)], "doc_id long, text string")
    start = time.monotonic()
    found = license_scan.license_scan(rows, license_scan.notices(spark)).select("doc_id", "license").collect()
    assert sorted(map(str, found)) == sorted(
        f"Row(doc_id={i}, license='{license}')" for i in (1, None) for license in ("GPL-or-later", "MIT")
    )
    assert time.monotonic() - start < 100
