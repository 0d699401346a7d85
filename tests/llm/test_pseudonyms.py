"""National forms of personal values."""

from __future__ import annotations

import re

from activitylake.llm.pseudonyms import pseudonymize


def test_national_phones_dates_and_account_numbers(spark):
    # made-up personal values for the test
    phones = ["(316) 555-2121", "316-555-2121", "+33 1 23 45 67 89", "+33 (0)1 23 45 67 89", "01 23 45 67 89", "020 7946 0958", "(030) 1234567"]
    dates = [f"{day}/12/1980" for day in range(13, 32)]
    accounts = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]
    kept = ["DE88 3704 0044 0532 0130 00", "31/31/1980", "in 2020 of 1,234,567 or 3.14159265", "12 345 678"]
    values = [*phones, *dates, *accounts, *kept]
    frame = spark.createDataFrame([(i, f"see {v} EUR") for i, v in enumerate(values)], "doc_id int, text string")
    new = [r.text[4:-4] for r in pseudonymize(frame, "key").orderBy("doc_id").collect()]
    shape = lambda t: re.sub("[A-Z]", "A", re.sub(r"\d", "0", t))
    assert list(map(shape, new)) == list(map(shape, values))
    assert [v for v, n in zip(values, new, strict=True) if v == n] == kept
    moved = new[len(phones) : len(phones) + len(dates)]
    assert len(set(moved)) == len(dates) and all(int(d[:2]) > 12 for d in moved)
    ibans = [x.replace(" ", "") for x in new[-len(kept) - 3 : -len(kept)]]
    assert ibans[0] == ibans[1]
    assert all(int("".join(str(int(c, 36)) for c in x[4:] + x[:4])) % 97 == 1 for x in ibans)
