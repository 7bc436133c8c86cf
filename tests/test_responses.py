"""API responses as files: whole, cut off, empty and failed ones; all made up for the test."""

from __future__ import annotations

import json

import pytest

from hourloom.plans import inputs

FIELD, LIST = "f-1", "l-1"


def _land(folder, partition, text):
    target = folder / partition
    target.mkdir(parents=True)
    (target / "response.json").write_text(text, encoding="utf-8")


def _task(task_id, *values, name="b"):
    fields = [{"id": "other", "type": "x", "value": [1]}] + [{"id": FIELD, "type": "drop_down", "value": v} for v in values]
    return {"id": task_id, "name": name, "status": "open", "archived": False, "extra": {"ignored": 1}, "custom_fields": fields}


@pytest.fixture()
def landed(tmp_path):
    odd_name = ' "quoted"\n\ttwo lines, é 漢 \\ '
    pages = {
        1: [_task("t1", 1), _task("t2", 1.0), _task("t3", "1"), _task("t4", "o-1", 0), _task("t5", {"id": "o-0"}, name=odd_name)],
        2: [],
        3: [_task("t6"), _task("t7", None), _task("t8", True), _task("t9", {"name": "own"}), _task("t9", {"name": "own"})],
    }
    texts = {n: json.dumps({"tasks": tasks}, indent=2, ensure_ascii=n == 1) for n, tasks in pages.items()}
    for page, text in {**texts, 4: texts[3][: len(texts[3]) // 2], 5: '{"err": "Rate limit reached"}', 6: "<html>"}.items():
        _land(tmp_path / "pages", f"page_no={page}", text)
    options = [{"id": f"o-{i}", "name": f"label {i}", "orderindex": i} for i in range(3)]
    fields = [{"id": "other", "type_config": {}}, {"id": FIELD, "type_config": {"options": options}}, {"id": FIELD, "type_config": {"options": []}}]
    _land(tmp_path / "fields", f"list_id={LIST}", json.dumps({"fields": fields}))
    _land(tmp_path / "fields", "list_id=l-2", json.dumps({"fields": fields[::-1]}))
    return tmp_path, odd_name


def test_broken_pages_cost_only_their_own_entries(spark, landed):
    folder, odd_name = landed
    got = inputs.task_list_ingest(spark, f"{folder}/pages", f"{folder}/fields", LIST, FIELD).collect()
    broken = [tuple(r) for r in got if not r.readable]
    assert sorted(broken) == [(page, False, None, None, None, None, None) for page in (4, 5, 6)]
    labels = sorted((r.page_no, r.task_id, r.industry_type) for r in got if r.readable)
    assert labels == [
        (1, "t1", "label 1"), (1, "t2", "Not Set"), (1, "t3", "Not Set"), (1, "t4", "label 1"), (1, "t5", "label 0"),
        (3, "t6", "Not Set"), (3, "t7", "Not Set"), (3, "t8", "label 1"), (3, "t9", "own"), (3, "t9", "own"),
    ]
    assert next(r.name for r in got if r.task_id == "t5") == odd_name
