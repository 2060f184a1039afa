"""The saved mail filter, genre charts and basket rules on made-up files and rows."""

import itertools
import math
import os
from collections import Counter

from quarry.plans.baskets import basket_rules
from quarry.plans.charts import genre_charts
from quarry.plans.mail_filter import read_mail_files, sort_inbox, train_mail_filter

# Messages made up for this test.
MAIL = {
    "ham": ["From: a\n\nlunch at noon caf\xe9", "From: b\n\nMinutes of the lunch\ttalk", "no empty line"],
    "spam": ["From: c\n\nwin win WIN money", "From: d\r\n\r\nmoney\r\nfor lunch", "x\n\n"],
}
INBOX = ["x\n\nWin the lunch", "x\n\nCAF\xc9 noon", "x\n\nmoney money unheard", "x\n\nunheard", "", "x\n\nWin the lunch"]


def put(folder, texts):
    os.makedirs(folder)
    for k, text in enumerate(texts):
        with open(f"{folder}/{k}", "wb") as f:
            f.write(text.encode("latin-1"))


def body_words(text):
    cut = text.replace("\r\n", "\n").split("\n\n", 1)
    return cut[1].lower().split() if len(cut) > 1 else []


def test_filter_equals_naive_bayes_by_hand(spark, tmp_out):
    for name, texts in MAIL.items():
        put(f"{tmp_out}/classes/{name}", texts)
    put(f"{tmp_out}/inbox", INBOX)
    train_mail_filter(spark, f"{tmp_out}/classes", f"{tmp_out}/model")
    got = {int(r["path"].rsplit("/", 1)[1]): r for r in sort_inbox(spark, f"{tmp_out}/inbox", f"{tmp_out}/model").collect()}
    counts = {c: Counter(w for t in texts for w in body_words(t)) for c, texts in MAIL.items()}
    known = set().union(*counts.values())

    def score(name, text):
        total = sum(counts[name].values()) + len(known)
        return round(sum(math.log((counts[name][w] + 1) / total) for w in body_words(text) if w in known), 9)

    assert [got[k]["predicted"] for k in range(len(INBOX))] == [max(sorted(MAIL), key=lambda c: score(c, t)) for t in INBOX]
    assert got[1]["body"] == "CAF\xc9 noon" and got[4]["body"] == ""


def test_genre_charts_rank_and_keep_odd_titles(spark, tmp_out):
    with open(f"{tmp_out}/ratings", "w", encoding="latin-1") as f:
        for item, stars in ((1, [4, 4]), (2, [5, 3, 4]), (3, [5, 5]), (4, [1]), (5, ["", ""]), (9, [5, 5])):
            f.writelines(f"{user}\t{item}\t{s}\t\n" for user, s in enumerate(stars))
    with open(f"{tmp_out}/titles", "w", encoding="latin-1") as f:
        f.write('1|"Caf\xe9 | ""Noir""\nII"||"[""Drama"",""Drama"",null]"\n2|Same|x|"[""Drama"",""Crime""]"\n3|Same||\n4|Rare||[]\n5|Unrated||[]\n')
    charts = genre_charts(spark, f"{tmp_out}/ratings", f"{tmp_out}/titles", least_ratings=2, n=2)
    assert sorted(map(tuple, charts.collect()), key=str) == sorted([
        ("Drama", 1, 2, "Same", 3, 4.0), ("Drama", 2, 1, 'Caf\xe9 | "Noir"\nII', 2, 4.0), ("Crime", 1, 2, "Same", 3, 4.0),
        (None, 1, 3, "Same", 2, 5.0)], key=str)


def test_basket_rules_equal_brute_force(spark):
    baskets = [set("abc"), set("abc"), set("abd"), set("bd"), set("a"), set("cd"), set("abcd")]
    rows = [(p, i) for p, items in enumerate(baskets) for i in items] + [(0, "a"), (7, None)]
    df = spark.createDataFrame(rows, "person long, item string")
    people = len(baskets) + 1

    def holders(items):
        return sum(b >= set(items) for b in baskets)

    for share, least in ((0.0, 2), (3 / 8, 1), (0.01, 1)):
        want = {}
        for size in (2, 3, 4):
            for items in itertools.combinations("abcd", size):
                if holders(items) >= max(least, math.ceil(share * people)):
                    for one in items:
                        rest = tuple(i for i in items if i != one)
                        confidence = holders(items) / holders(rest)
                        want[rest, one] = (holders(items), round(confidence, 9), round(confidence * people / holders(one), 9))
        got = {(tuple(r[0]), r[1]): (r[2], round(r[3], 9), round(r[4], 9)) for r in basket_rules(df, "person", "item", share, least).collect()}
        assert got == want
    assert basket_rules(df.limit(0), "person", "item", 0.01, 2).count() == 0


def test_small_mail_files_are_shared_out_and_empty_ones_kept(spark, tmp_out):
    folder = f"{tmp_out}/ham+spam 100%"
    put(folder, ["x\n\ncaf\xe9"] * 40)
    for name in ("a b", "c+d%20"):
        open(f"{folder}/{name}", "wb").close()
    mail = read_mail_files(spark, f"{tmp_out}/*")
    assert sorted(map(tuple, mail.collect())) == sorted(
        (f"file:{folder}/{name}", "ham+spam 100%", "" if " " in str(name) or "+" in str(name) else "caf\xe9") for name in [*range(40), "a b", "c+d%20"])
    held = mail.where("body <> ''").rdd.glom().map(len).collect()
    assert sum(n > 0 for n in held) >= 4
