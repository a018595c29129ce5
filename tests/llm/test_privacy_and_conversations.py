"""Pseudonyms that keep formats, and conversations rebuilt from quotations."""

import re

from pyspark.sql import functions as F

from ovenflow.llm import pseudonyms, quotations


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


# Made-up personal values, each alone in a sentence.
VALUES = ["4417 7442 8035 1547", "4417744280351547", "+1 (132) 555-1352", "415-555-2671", "555 123 4567", "+1 555 123 4567", "+15551234567", "5551234567", "12/31/1999", "02.29.2000", "153.207.106.222", "una.b-89@mail7.example.com", "1980-02-29", "31/12/1999", "01.02.2003", "123-45-6789"]
LEFT_ALONE = ["9000426309966109", "1980-02-30", "31.02.1999", "999.1.1.1", "2024", "3.14159", "000-12-3456"]


def replaced(spark, texts, key="a key"):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r.doc_id: r for r in pseudonyms.pseudonymized(table, key).collect()}


def test_values_change_within_their_format(spark):
    rows = replaced(spark, [f"See {v}, then {v}." for v in VALUES])
    for i, value in enumerate(VALUES):
        first, second = re.fullmatch(r"See (.*), then (.*)\.", rows[i].text).groups()
        assert first == second != value
        assert rows[i].n_replaced == 2
        form = lambda text: re.sub("[a-z]", "a", re.sub("[0-9]", "0", text))
        if value.count(".") != 3:
            assert form(first) == form(value)
        if value.startswith("4417"):
            assert luhn(first)
    # The same card number, written with and without spaces, stays the same one.
    cards = [re.search("See ([0-9 ]+)", rows[i].text).group(1).replace(" ", "") for i in (0, 1)]
    assert cards[0] == cards[1]
    assert replaced(spark, ["See " + VALUES[0]], "other key")[0].text not in rows[0].text


def test_other_text_stays(spark):
    texts = [*(f"See {v}." for v in LEFT_ALONE), None, "", "é" * 100_000 + "@", "1" * 50_000]
    rows = replaced(spark, texts)
    assert [rows[i].text for i in range(len(texts))] == texts
    assert {r.n_replaced for r in rows.values()} == {0}


def test_cards_among_other_digits_change(spark):
    # Made-up card numbers and neighbours; {} stands for a card.
    card, amex = "4417 7442 8035 1547", "3782 822463 10005"
    forms = ["{} 12/25", "{} 123", "2 {}", "1234567 {}", "25 {} 12 25 123", "{} 1234 5678", "2 {} 9"]
    rows = replaced(spark, [f"Paid {form.format(number)}." for number in (card, card.replace(" ", ""), amex) for form in forms])
    alone = {number: replaced(spark, [number])[0].text for number in (card, card.replace(" ", ""), amex)}
    expected = [f"Paid {form.format(new)}." for new in alone.values() for form in forms]
    assert [rows[i].text for i in range(len(expected))] == expected
    assert {r.n_replaced for r in rows.values()} == {1}
    both = replaced(spark, [f"{card} {amex} 7", f"{card} 1980-02-29", f"{card} 415-555-2671", f"{card} 31/12/1999"])
    assert [both[i].n_replaced for i in range(4)] == [2] * 4
    assert both[0].text == f"{alone[card]} {alone[amex]} 7"


def test_month_first_dates_stay_apart(spark):
    # Made-up dates: every day of two years that can only be read month-first.
    dates = [f"{month:02}/{day}/{year}" for year in (1999, 2000) for month in range(1, 13) for day in range(13, 29)]
    new = [r.text for r in replaced(spark, dates).values()]
    assert len(set(new)) == len(dates)
    assert all(int(date[:2]) <= 12 < int(date[3:5]) for date in new)


def test_one_date_has_one_pseudonym_in_all_forms(spark):
    # Made-up dates.
    forms = ["1999-12-31", "12/31/1999", "31.12.1999", "1990-05-01", "1/5/1990", "01.05.1990", "5/17/2024", "2024-05-17"]
    new = [r.text for _, r in sorted(replaced(spark, forms).items())]
    day = lambda text: sorted(map(int, re.findall("[0-9]+", text)))
    assert day(new[0]) == day(new[1]) == day(new[2]) and day(new[3]) == day(new[4]) == day(new[5]) and day(new[6]) == day(new[7])
    assert not set(new) & set(forms) and len({*map(str, map(day, new))}) == 3


def test_addresses_and_numbers_keep_apart_and_valid(spark):
    # Made-up addresses: long names that differ in a few letters, and names in other alphabets.
    names = [f"{'z' * (12 - n)}{'a' * n}" for n in range(12)] + [f"aaaaaaaaaa{a}{b}" for a in "wxyz" for b in "wxyz"] + ["иван", "ивана", "josé", "jose", "李雷"]
    new = [r.text for r in replaced(spark, [f"{name}@example.com" for name in names]).values()]
    assert len(set(new)) == len(names) and not {name + "@example.com" for name in names} & set(new)
    assert not any(re.search("[^ -~]", text) for text in new)
    numbers = [f"{n:03}-{n % 98 + 1:02}-{n * 7 + 1:04}" for n in range(1, 665)]
    new = [r.text for r in replaced(spark, numbers).values()]
    assert len(set(new)) == len(numbers) and all(re.fullmatch(pseudonyms.SOCIAL_SECURITY, text) for text in new)


def test_the_key_is_in_no_plan(spark):
    result = pseudonyms.pseudonymized(spark.createDataFrame([(1, "1980-02-29")], "doc_id int, text string"), "a very secret key")
    result.collect()
    assert "very secret" not in result._jdf.queryExecution().toString()


def test_network_is_a_permutation(spark):
    numbers = spark.range(319 * 229).select(pseudonyms.permuted(F.col("id"), 319, 229, F.lit("k"), F.lit("t")).alias("n"))
    assert numbers.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()[:] == (319 * 229, 0, 319 * 229 - 1)


# An invented exchange of messages.
MESSAGES = [
    (1, 0, "user", "When do you open?\nIs Sunday fine?"),
    (1, 1, "assistant", "> When do you open?\n> Is Sunday fine?\n\nAt six. Closed on Sunday."),
    (1, 2, "user", "Do you sell rye?"),
    (1, 3, "user", "> > When do you open?\n> At six.  closed on SUNDAY.\nThanks!"),
    (1, 4, "assistant", ">Do you sell rye?\r\nYes."),
    (1, 5, "user", "> Never said by anyone\nHm."),
    (2, 0, "user", None),
    (2, 1, "user", "> When do you open?\nAnother conversation."),
    (None, 0, "user", "Lost."),
]


def test_threads_follow_quotations(spark):
    table = spark.createDataFrame([(*m, 1) for m in MESSAGES], "conv_id bigint, turn int, role string, text string, thread int")
    rows = [tuple(r) for r in quotations.reply_ordered(table).collect()]
    assert rows == [
        (None, 0, 0, "user", None, "Lost."),
        (1, 0, 0, "user", None, "When do you open?\nIs Sunday fine?"),
        (1, 0, 1, "assistant", 0, "At six. Closed on Sunday."),
        (1, 0, 3, "user", 1, "Thanks!"),
        (1, 2, 2, "user", None, "Do you sell rye?"),
        (1, 2, 4, "assistant", 2, "Yes."),
        (1, 5, 5, "user", None, "Hm."),
        (2, 0, 0, "user", None, ""),
        (2, 1, 1, "user", None, "Another conversation."),
    ]
    assert quotations.reply_ordered(table.limit(0)).count() == 0


def test_repeated_turns_stay(spark):
    table = spark.createDataFrame([m for m in MESSAGES[:2] for _ in range(3)], "conv_id bigint, turn int, role string, text string")
    assert [r.reply_to for r in quotations.reply_ordered(table).collect()] == [None] * 3 + [0] * 3


def test_a_long_thread_is_followed_to_its_start(spark):
    turns = [(7, 0, "user", "Message 0.")] + [(7, i, "user", f"> Message {i - 1}.\nMessage {i}.") for i in range(1, 90)]
    rows = quotations.reply_ordered(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).collect()
    assert [(r.turn, r.thread, r.reply_to) for r in rows] == [(i, 0, i - 1 if i else None) for i in range(90)]


def test_repeated_messages_are_told_apart(spark):
    # An invented conversation in which short messages come again, some of them much later.
    said = {0: "Hello.", 2: "Thanks.", 3: "At six.\nThanks.", 8: "Thanks.", 9: "> Thanks.\nWelcome.", 10: "> At six.\n> Thanks.\nGood.", 11: "> Thanks.\nThanks.", 200: "> Thanks.\nStill.", 300: "Thanks.", 301: "> Thanks.\nSure.", 400: "> Hello.\nHello.", 401: "One.\nTwo.\nThree.", 402: "Two.", 403: "> One.\n> Two.\nFour."}
    table = spark.createDataFrame([(1, turn, "user", text) for turn, text in said.items()], "conv_id bigint, turn int, role string, text string")
    links = {r.turn: (r.thread, r.reply_to) for r in quotations.reply_ordered(table).collect() if r.reply_to is not None}
    assert links == {9: (8, 8), 10: (3, 3), 11: (8, 8), 200: (8, 11), 301: (300, 300), 400: (0, 0), 403: (401, 401)}
