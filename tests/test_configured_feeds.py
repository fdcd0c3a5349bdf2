"""Feeds described by configuration alone, on small files. Cards and accounts are made up for the test."""

import datetime as dt
import os

import pytest

from cardwatch.plans.configured import Feed, feed_warehouse, load_feeds

CARDS = {"pattern": r"cards_[0-9]{8}\.txt", "columns": {"card": "string", "account": "string", "changed": "timestamp_ntz"},
         "mapping": {"card": "card_num", "account": "account_num"}, "history": {"key": "card", "change_date": "changed"}, "facts": True}


def land(folder, day, text):
    (folder / f"cards_{day}.txt").write_text(text)


def test_a_described_feed_goes_to_history_and_facts(spark, tmp_path):
    landing, feeds = tmp_path / "landing", [Feed.from_settings("cards", CARDS)]
    landing.mkdir()
    wh = feed_warehouse(spark, f"{tmp_path}/wh", feeds, {"dim_cards": "card_history"})
    land(landing, "02032021", "account;card;changed\nA2;K1 ;2021-03-02 10:00:00\n;K2;\n")
    land(landing, "01032021", "card;account;changed;more\nK1 ;A1;;x\nK2;;;y\n")
    assert load_feeds(wh, str(landing), feeds) == 2
    day, end = dt.date(2021, 3, 2), dt.date(3000, 1, 1)
    history = {("K1 ", "A1", dt.date(1800, 1, 1), day, True), ("K1 ", "A2", day, end, False), ("K2", None, dt.date(1800, 1, 1), end, False)}
    facts = [("K1 ", "A1"), ("K1 ", "A2"), ("K2", None)]
    assert {tuple(r) for r in wh.read("dim_cards").collect()} == history and os.path.exists(f"{tmp_path}/wh/card_history")
    assert sorted(map(tuple, wh.read("fact_cards").collect()), key=str) == facts
    assert [tuple(r) for r in wh.read("meta_feed_watermarks").collect()] == [("cards", day)]

    # Nothing new: nothing changes. A later file goes on from what the warehouse holds.
    assert load_feeds(wh, str(landing), feeds) == 0
    land(landing, "03032021", "card;account;changed\nK2;;\nK1 ;A2;2021-03-03 01:00:00\n")
    assert load_feeds(wh, str(landing), feeds) == 1
    assert {tuple(r) for r in wh.read("dim_cards").collect()} == history
    assert sorted(map(tuple, wh.read("fact_cards").collect()), key=str) == facts

    land(landing, "04032021", "card;changed\nK3;\n")
    with pytest.raises(ValueError, match="no header with the columns"):
        load_feeds(wh, str(landing), feeds)


def test_a_wrong_description_is_refused():
    with pytest.raises(ValueError, match="no type for account"):
        Feed.from_settings("cards", CARDS | {"columns": {"card": "string", "changed": "date"}})
    with pytest.raises(ValueError, match="no target"):
        Feed.from_settings("cards", CARDS | {"history": None, "facts": False})
