"""Pseudonyms: round trips of the permutation, kept formats, linked values.  All personal data here is made up."""

import datetime
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from raincanopy.llm.pseudonyms import DAY_RANGES, TURNS, permute, pseudonymize, pseudonymize_documents


def _undone(values, radices, key):
    """The permutation backwards, turn by turn."""
    values = list(values)
    for turn in range(TURNS, 0, -1):
        others = ",".join(str(value) for at, value in enumerate(values) if at % 2 != turn % 2)
        seen = f"{key}|{turn}|{others}"
        digest = "".join(hashlib.sha256(text.encode()).hexdigest() for text in (seen, f"{seen}|1", f"{seen}|2"))
        for at in range(turn % 2, len(values), 2):
            values[at] = (values[at] - int(digest[at // 2 * 4 : at // 2 * 4 + 4], 16)) % radices[at]
    return values


def test_permutation_can_be_undone(spark):
    pick = random.Random(2)
    rows = []
    for _ in range(100):
        radices = pick.choices((1, 10, 26, 256, 232), k=pick.randint(2, 90))
        rows.append(([pick.randrange(radix) for radix in radices], radices))
    frame = spark.createDataFrame(rows, "v array<int>, r array<int>")
    for values, radices, moved in frame.select("v", "r", permute(F.col("v"), F.col("r"), "secret").alias("moved")).collect():
        assert all(0 <= value < radix for value, radix in zip(moved, radices, strict=True))
        assert _undone(moved, radices, "secret") == values


def test_small_domain_is_permuted_without_collisions(spark):
    frame = spark.range(220 * 232).select(F.array((F.col("id") / 232).cast("int"), (F.col("id") % 232).cast("int")).alias("v"))
    assert frame.select(permute(F.col("v"), F.array(F.lit(220), F.lit(232)), "k").alias("p")).distinct().count() == 220 * 232


def _changed(documents, texts, key="k"):
    rows = documents(list(enumerate(texts))).select("doc_id", pseudonymize(F.col("text"), key).alias("x")).orderBy("doc_id").collect()
    return [(row.x.text, row.x.replaced) for row in rows]


def _luhn(number):
    digits = [int(sign) for sign in reversed(re.sub(r"\D", "", number))]
    return sum(d if at % 2 == 0 else d * 2 - 9 * (d > 4) for at, d in enumerate(digits)) % 10 == 0


@pytest.mark.parametrize(
    "value",
    ["Ann.Lee7@mail4.example.com", "+1 (559) 555-3817", "212-555-0199", "4111 1111 1111 1111", "5500000000000004", "152.143.123.131", "1980-02-29"]
    + ["31.12.1999", "25/12/2001", "078-05-1120", "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"],
)
def test_format_stays_and_equal_values_stay_linked(documents, value):
    texts = [value, f"({value}), twice: {value}.", f'x="{value}"']
    (alone, one), (twice, two), (quoted, _) = _changed(documents, texts)
    assert alone != value and (one, two) == (1, 2)
    assert twice == f"({alone}), twice: {alone}." and quoted == f'x="{alone}"'
    shape = lambda text: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d+" if value.count(".") == 3 else r"\d", "0", text)))
    assert shape(alone)[:9] == shape(value)[:9] and shape(alone)[-3:] == shape(value)[-3:]
    if re.fullmatch(r"[45][\d ]+", value):
        assert _luhn(alone)
    for layout in ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y"):
        if re.fullmatch(r"\d+([-./])\d\d\1\d+", value) and re.sub(r"\d", "0", datetime.date(2000, 1, 1).strftime(layout)) == re.sub(r"\d", "0", value):
            datetime.datetime.strptime(alone, layout)
    assert _changed(documents, [value], "other key")[0][0] != alone


def test_dates_of_all_years_and_timestamps_are_replaced(documents):
    texts = ["born 1985-03-12T08:00:00Z", "1985-03-12", "0001-01-01", "1899-12-31", "2039-09-29", "31.12.9999"]
    changed = _changed(documents, texts)
    assert all(new != old and count == 1 for (new, count), old in zip(changed, texts, strict=True))
    assert changed[0][0] == f"born {changed[1][0]}T08:00:00Z"
    assert all(datetime.date.fromisoformat(text) for text, _ in changed[1:5]) and datetime.datetime.strptime(changed[5][0], "%d.%m.%Y")


def test_day_ranges_hold_every_day():
    first = datetime.date(1900, 1, 1).toordinal()
    ends = [start + high * low for start, high, low in DAY_RANGES]
    assert first + DAY_RANGES[0][0] == 1 and ends == [DAY_RANGES[1][0], DAY_RANGES[2][0], datetime.date.max.toordinal() - first + 1]


def test_bank_accounts_keep_country_and_check_digits(documents):
    values = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    for value, (new, count) in zip(values, _changed(documents, [f"to {value} 5 TREES" for value in values]), strict=True):
        new = new.removeprefix("to ").removesuffix(" 5 TREES")
        assert count == 1 and new[4:] != value[4:] and new[:2] == value[:2] and len(new) == len(value)
        plain = new.replace(" ", "")
        assert int("".join(str(int(sign, 36)) for sign in plain[4:] + plain[:4])) % 97 == 1
    assert _changed(documents, ["DE88370400440532013000"]) == [("DE88370400440532013000", 0)]


def test_neighbours_do_not_run_together(documents):
    values = ["4785380592391139", "86.227.24.100", "+1 (559) 555-3817", "a@b.example.com"]
    alone = [text for text, _ in _changed(documents, values)]
    orders = [values, values[::-1], [values[2], values[1], values[0]], [values[2], "12", values[0], "7"]]
    known = dict(zip(values, alone, strict=True))
    assert [text for text, _ in _changed(documents, [" ".join(x) for x in orders])] == [" ".join(known.get(v, v) for v in x) for x in orders]


def test_other_texts_stay(documents):
    texts = ["plain", "", None, "9777946427004852", "300.1.2.3", "2023-02-30", "version 1.2.3 of 12 trees @ home", "1,234,567 and 3.14", "é" * 9]
    assert _changed(documents, texts) == [(text, 0) for text in texts]


def test_long_texts_and_many_matches(documents):
    text = "call +1 (559) 555-3817 or " * 2000
    (changed, count), = _changed(documents, [text])
    assert count == 2000 and len(changed) == len(text) and "555-3817" not in changed


def test_documents_keep_rows_and_columns(documents):
    docs = documents([(1, "a@b.example.com"), (1, "a@b.example.com"), (None, None)])
    changed = pseudonymize_documents(docs, "k")
    assert changed.columns == docs.columns and changed.count() == 3
    assert pseudonymize_documents(documents([]), "k").count() == 0


def test_no_two_places_of_a_secret_move_together(spark):
    pick = random.Random(4)
    # Made-up secrets and addresses in which symbols a fixed distance apart are equal.
    secrets = ["".join(pick.choices("0123456789", k=16)) * 4 for _ in range(60)]
    rows = spark.createDataFrame([(secret,) for secret in secrets], "text string").select(pseudonymize(F.col("text"), "key")["text"]).collect()
    moved = [[(int(new) - int(old)) % 10 for old, new in zip(secret, row[0])] for secret, row in zip(secrets, rows)]
    for one in range(64):
        for other in range(one):
            assert len({(steps[one] - steps[other]) % 10 for steps in moved}) > 3


def test_dates_with_slashes_stay_apart(spark):
    days = [datetime.date(1, 1, 1) + datetime.timedelta(days=n) for n in (*range(0, 3652059, 501), *range(693000, 694400), 3652058)]
    dates = sorted({f"{a:02}/{b:02}/{day.year:04}" for day in days for a, b in ((day.day, day.month), (day.month, day.day))})
    rows = spark.createDataFrame([(date,) for date in dates], "text string").select(pseudonymize(F.col("text"), "key")["text"]).collect()
    assert len({row[0] for row in rows}) == len(dates)
    for date, row in zip(dates, rows):
        assert (int(date[3:5]) > 12) == (int(row[0][3:5]) > 12) and len(row[0]) == 10
