"""The search for leaked benchmark items against brute force, on made-up items and documents."""

from __future__ import annotations

import random
import re

from reelrank.llm import decontaminate


def shingles(text: str | None) -> set[str]:
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_leaks_equal_brute_force_containment(spark):
    rnd = random.Random(11)
    words = [f"word{i}" for i in range(300)]
    items = [(i, " ".join(rnd.choice(words) for _ in range(rnd.randrange(1, 60)))) for i in range(40)]
    items += [(40, None), (41, " ?! "), (42, items[3][1]), (42, items[3][1])]
    docs: list[tuple[int | None, str | None]] = []
    for i in range(60):
        item = (items[rnd.randrange(40)][1] or "").split()
        for _ in range(rnd.randrange(3)):
            item[rnd.randrange(len(item))] = "changed"
        filler = [rnd.choice(words) for _ in range(rnd.randrange(400))]
        docs.append((i, " ".join(filler[:50] + item + filler[50:]).upper()))
    docs += [(60, None), (61, ""), (62, items[3][1]), (62, items[3][1]), (63, items[5][1].replace(" ", ", "))]
    wanted = {}
    for doc_id, text in docs:
        for item_id, item in items:
            of_item = shingles(item)
            found = len(of_item & shingles(text))
            if of_item and found >= 0.8 * len(of_item):
                wanted[doc_id, item_id] = (len(of_item), found)
    docs_frame = spark.createDataFrame(docs, "doc_id long, text string")
    items_frame = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.leaks(docs_frame, items_frame).collect()
    assert {(r.doc_id, r.item_id): (r.n_shingles, r.n_found) for r in rows} == wanted
    assert len(rows) == len(wanted) > 20

    kept = decontaminate.remove_leaks(docs_frame.union(spark.createDataFrame([(None, items[3][1])], docs_frame.schema)), items_frame)
    leaked = {doc_id for doc_id, _ in wanted}
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted([str(i) for i, _ in docs if i not in leaked] + ["None"])
    assert decontaminate.leaks(docs_frame, items_frame.limit(0)).count() == 0
    assert decontaminate.leaks(docs_frame.limit(0), items_frame).count() == 0
