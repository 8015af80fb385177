"""Tables kept as text: good rows load typed, broken ones are kept as they are."""

import pytest

from tradeledger.plans.publish import publish_import

# Deliberately broken rows, made up for the test: a word for a number, a date that is none, a row cut short.
CSV = ["id,grain_id,warehouse_id,quantity_kg,reorder_level,last_updated",
       "1,5,2,10.50,,2026-01-05T09:00:00Z", "two,5,2,1,0,2026-01-05T09:00:00Z", "3,5,2,1,0,yesterday", "4,5"]
JSON = ['{"id": 1, "grain_id": 5, "warehouse_id": 2, "quantity_kg": 10.50, "last_updated": "2026-01-05T09:00:00Z"}',
        '{"id": "two", "grain_id": 5}', '{"id": 3, "last_updated": "yesterday"}', '{"id": 4, "grain']


@pytest.mark.parametrize("fmt, lines, bad", [("csv", CSV, CSV[2:]), ("json", JSON, JSON[1:])])
def test_unreadable_rows_are_set_apart(spark, tmp_path, fmt, lines, bad):
    (tmp_path / "stock").write_text("\n".join(lines) + "\n")
    good, rejects = publish_import(spark, "inventory", str(tmp_path / "stock"), fmt, str(tmp_path / "out"))
    assert [(r.id, r.grain_id, str(r.quantity_kg), r.reorder_level, r.last_updated.year) for r in good.collect()] == [
        (1, 5, "10.50", None, 2026)]
    assert sorted(r.unreadable for r in rejects.collect()) == sorted(bad)
