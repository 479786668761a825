import random

from starlens.llm import preferences

SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string, prompt string"


def records(spark, rows):
    return preferences.preference_records(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))


def rendered(*turns):
    return "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in turns)


def test_prompt_is_the_common_prefix(spark):
    """Made-up chats."""
    both = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "more")]
    chosen, rejected = [(3, "assistant", "good"), (4, "user", "ok"), (5, "assistant", "fine")], [(3, "assistant", "bad")]
    rows = [(1, side, *t) for side, own in (("chosen", chosen), ("rejected", rejected)) for t in both + own]
    found = records(spark, rows).collect()
    assert len(found) == 1
    r = found[0]
    assert r.prompt == rendered(*(t[1:] for t in both))
    assert (r.chosen, r.rejected) == (rendered(*(t[1:] for t in chosen)), rendered(*(t[1:] for t in rejected)))
    cut = lambda text, spans: [text[s.start:s.end] for s in spans]
    assert cut(r.chosen, r.chosen_loss) == ["good<|end|>\n", "fine<|end|>\n"] and cut(r.rejected, r.rejected_loss) == ["bad<|end|>\n"]


def test_long_conversations_are_one_record(spark):
    rows = [(1, side, t, "assistant", f"{side if t >= 700 else ''}{t}") for side in ("chosen", "rejected") for t in range(1000)]
    r, = records(spark, rows).collect()
    assert r.prompt == rendered(*(("assistant", t) for t in range(700)))
    assert r.chosen == rendered(*(("assistant", f"chosen{t}") for t in range(700, 1000)))
    assert [r.rejected[s.start:s.end] for s in r.rejected_loss] == [f"rejected{t}<|end|>\n" for t in range(700, 1000)]


def plain_record(pair):
    """A pair's record by going through its turns."""
    keyed = {s: {r[1]: (r[2], r[3]) for r in pair if r[0] == s} for s in ("chosen", "rejected")}
    turns = sorted(keyed["chosen"].keys() | keyed["rejected"].keys())
    same = 0
    while same < len(turns) and keyed["chosen"].get(turns[same]) == keyed["rejected"].get(turns[same]):
        same += 1
    made = [rendered(*(keyed["chosen"][t] for t in turns[:same]))]
    spans = []
    for side in ("chosen", "rejected"):
        text, marked = "", []
        for role, said in (keyed[side][t] for t in turns[same:] if t in keyed[side]):
            start = len(text) + len(f"<|{role}|>\n")
            text += rendered((role, said))
            marked += [(start, len(text))] if role == "assistant" else []
        made.append(text)
        spans.append(marked)
    return *made, *spans


def test_records_equal_going_through_the_turns(spark, monkeypatch):
    monkeypatch.setattr(preferences, "BLOCK", 3)
    draw = random.Random(1)
    pairs = {}
    for i in range(150):  # made-up chats
        turns = [(t, draw.choice(["user", "assistant"]), draw.choice(["a", "é", "long text", ""])) for t in range(draw.randint(1, 12))]
        edited = [(t, r, x if draw.random() < 0.9 else x + "!") for t, r, x in turns[:draw.randint(0, 12)]]
        pairs[i] = [("chosen", *t) for t in turns] + [("rejected", *t) for t in edited]
    found = records(spark, [(i, *t) for i, pair in pairs.items() for t in pair]).collect()
    assert {r.pair_id: (r.prompt, r.chosen, r.rejected, [tuple(s) for s in r.chosen_loss], [tuple(s) for s in r.rejected_loss]) for r in found} == {
        i: plain_record(pair) for i, pair in pairs.items()}


def test_odd_rows(spark):
    rows = [(None, "chosen", 1, "user", "x"), (1, None, 1, "user", "x"), (1, "other", 1, "user", "x"), (1, "chosen", None, "user", "x"),
            (2, "chosen", 1, None, None), (2, "chosen", 1, None, None), (3, "chosen", 1, "user", "a"), (3, "rejected", 1, "user", "a"),
            (4, "rejected", 1, "assistant", "b"), (4, "rejected", 1, "assistant", "a")]
    found = {r.pair_id: (r.prompt, r.chosen, r.rejected) for r in records(spark, rows).collect()}
    assert found == {2: ("", rendered(("", "")), ""), 3: (rendered(("user", "a")), "", ""), 4: ("", "", rendered(("assistant", "a")))}
    assert records(spark, rows).limit(0).count() == 0
    assert preferences.preference_records(spark.createDataFrame([], SCHEMA)).count() == 0
