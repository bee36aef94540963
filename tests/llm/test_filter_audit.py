"""The filter audit against a run of the filters over plain rows, in every order."""

import re
from itertools import permutations

from basketlens.llm.filter_audit import FILTERS, audit_filters, swaps_through_all_orders


def failures(text, copied):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": copied}


def plain_audit(docs, good, toxic):
    """Rows as in the report; docs are (doc_id, text, source), a missing id is larger than all others."""
    rank = lambda doc_id: float("inf") if doc_id is None else doc_id
    judged = [(source or "", doc_id, failures(text or "", any(rank(i) < rank(doc_id) and (t or "") == (text or "") for i, t, _ in docs)))
              for doc_id, text, source in docs]
    report = []
    for part in {source for source, _, _ in judged}:
        rows, all_removed, steps = [j for j in judged if j[0] == part], dict.fromkeys(FILTERS, 0), []
        for order in permutations(FILTERS):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if r[2][name]], [r for r in left if not r[2][name]]
                all_removed[name] += len(gone)
                steps.append(("".join(order), step, name, len(left), len(gone), sum(r[2][name] for r in rows) - len(gone),
                              sum(r[2][name] and sum(r[2].values()) == 1 for r in rows), sum(r[1] in good for r in gone), sum(r[1] in toxic for r in gone)))
        report += [(part, *step, all_removed[step[2]]) for step in steps]
    return sorted(report)


def test_audit_equals_running_every_order(docs, labels, spark):
    busy = [(20 + i, "Some # " * (150 * (i % 2)) + f"w{i % 3} " + " ".join(f"x{k}" for k in range(199 + i % 4)), "a") for i in range(12)]
    table = docs.select("doc_id", "text", "source").union(spark.createDataFrame(busy, docs.select("doc_id", "text", "source").schema))
    rows = [tuple(r) for r in table.collect()]
    assert sorted(tuple(r) for r in audit_filters(table, labels).collect()) == plain_audit(rows, {1}, {9})


def test_empty_tables(docs, labels):
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert audit_filters(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def test_swaps_meet_each_order_once():
    for n in range(1, 6):
        order, met = list(range(n)), {tuple(range(n))}
        for place in swaps_through_all_orders(n):
            order[place], order[place + 1] = order[place + 1], order[place]
            met.add(tuple(order))
        assert len(met) == len(list(permutations(range(n)))) == 1 + len(list(swaps_through_all_orders(n)))
