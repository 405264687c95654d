"""Pseudonyms keep the form, link equal values and leave other texts alone."""

from __future__ import annotations

import datetime
import ipaddress
import re

from casebook.llm.pseudonyms import pseudonymise

#: Made-up personal data for the test.
TEXT = (
    "mail ann.lee42@mail.example.com or +1 (555) 010-2485, card 4111 1111 1111 1111, born 1984-02-29,"
    " from 70.123.182.155; ssn 123-45-6789."
)
FORM = re.compile(
    r"mail (\S+)@mail\.example\.com or (\+1 \(555\) \d{3}-\d{4}), card ([\d ]{19}), born ([\d-]{10}),"
    r" from ([\d.]+); ssn (\d{3}-\d\d-\d{4})\."
)
CLEAN = "CC BY-NC 4.0, version 3. In 2024 page 12-13 of 1,000,000; 1234567890123456 and 2023-02-30 at 300.1.2.3"


def luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def texts(spark, values, key="k"):
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "doc_id long, text string")
    return [(r.text, r.n_replaced) for r in pseudonymise(docs, key).orderBy("doc_id").collect()]


def test_values_keep_their_form(spark):
    (new, n), again, (other, _) = *texts(spark, [TEXT, f"x {TEXT}"]), texts(spark, [TEXT], "other")[0]
    assert n == 6 and again == (f"x {new}", 6) and other != new
    found, before = FORM.fullmatch(new), FORM.fullmatch(TEXT)
    assert all(a != b for a, b in zip(found.groups(), before.groups()))
    assert re.fullmatch(r"[a-z]{3}\.[a-z]{3}\d\d", found[1]) and luhn(found[3])
    datetime.date.fromisoformat(found[4])
    ipaddress.ip_address(found[5])


def test_different_values_stay_different(spark):
    days = [str(datetime.date(1999, 12, 1) + datetime.timedelta(i)) for i in range(700)]
    addresses = [f"10.0.{i // 256}.{i % 256}" for i in range(700)]
    numbers = [f"+1 (555) 010-{i:04}" for i in range(700)]
    for values in (days, addresses, numbers):
        assert len({text for text, _ in texts(spark, values)}) == len(values)


def test_other_texts_stay(spark, odd_docs, no_docs):
    assert texts(spark, [CLEAN, None, ""]) == [(CLEAN, 0), (None, 0), ("", 0)]
    assert sorted(map(str, pseudonymise(odd_docs, "k").drop("n_replaced").collect())) == sorted(
        map(str, odd_docs.collect())
    )
    assert pseudonymise(no_docs, "k").count() == 0


def test_values_stay_linked_however_they_are_written(spark):
    """Made-up numbers and dates, each in several notations."""
    digits = lambda text: re.sub("[^0-9]", "", text)
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]
    phones = ["+15550102485", "+1 (555) 010-2485", "+1 555 010 2485"]
    for values in (cards, phones):
        found = texts(spark, values)
        assert len({digits(text) for text, _ in found}) == 1 and digits(found[0][0]) != digits(values[0])
        assert [re.sub("[0-9]", "0", text) for text, _ in found] == [re.sub("[0-9]", "0", v) for v in values]
    dates = {
        "1984-02-29": "%Y-%m-%d",
        "29/02/1984": "%d/%m/%Y",
        "29.2.1984": "%d.%m.%Y",
        "02/29/1984": "%m/%d/%Y",
        "1984/02/29": "%Y/%m/%d",
        "29 February 1984": "%d %B %Y",
        "February 29, 1984": "%B %d, %Y",
    }
    found = texts(spark, [f"on {day}." for day in dates])
    days = {datetime.datetime.strptime(text[3:-1], form) for (text, _), form in zip(found, dates.values())}
    assert len(days) == 1 and days != {datetime.datetime(1984, 2, 29)}


def test_cards_from_2221_to_2720(spark):
    (new, n), *others = texts(spark, ["2223 0031 2200 3222", "2121 0031 2200 3224", "2720990000000007", "2721000000000004"])
    assert n == 1 and luhn(new) and 2221 <= int(new[:4]) <= 2720 and new != "2223 0031 2200 3222"
    assert [n for _, n in others] == [0, int(luhn("2720990000000007")), 0]


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "call +1 (555) 010-2485", "a", "b", "c", 7)], "doc_id int, text string, found string, `new` string, row string, n_replaced int")
    (row,) = pseudonymise(docs, "k").collect()
    assert (row.doc_id, row.found, row["new"], row.row, row.n_replaced) == (1, "a", "b", "c", 1)
