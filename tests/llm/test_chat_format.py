import hashlib

from hypothesis import given
from hypothesis import strategies as st

from shoal.llm import chat_format as c

# All conversations below are made up for these tests.
MARKED = st.lists(st.sampled_from(["\\", "###", "### ", ": ", ":", " ", " </turn>\n", "</turn>", "<", "<|", "|>", "\n", "a", "é𝄞"]),
                  max_size=12).map("".join)


@given(st.lists(st.tuples(MARKED, MARKED), max_size=4))
def test_template_is_reversible(turns):
    formatted = "".join(c.format_turn(role, c.escape(text)) for role, text in turns)
    assert [(role, text) for role, text, _, _ in c.read_turns(formatted)] == turns


def test_parts_become_placeholders():
    flat = c.PartVisitor(patch=10, audio_tokens=2, page_tokens=100).flatten([
        {"type": "text", "text": "see <|image:1|>"}, {"type": "image", "uri": "a.png", "width": 25, "height": 10}, None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.2}, {"type": "text", "text": None}, {"type": "document", "uri": None}])
    assert flat.text == "see \\<|image:1|><|image:1|><|audio:2|><|document:3|>"
    assert [(a["type"], a["uri"], a["tokens"]) for a in flat.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 3), ("document", None, 100)]


def test_unknown_parts_are_recorded():
    flat = c.PartVisitor().flatten([{"type": "video", "uri": "v"}, {"type": None, "uri": None}, {"type": "a|> ### ", "uri": "x"}])
    assert flat.text == "<|unknown:1|><|unknown:2|><|unknown:3|>"
    assert [(a["type"], a["uri"], a["tokens"]) for a in flat.attachments] == [("video", "v", 1), (None, None, 1), ("a|> ### ", "x", 1)]


def test_parts_column(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", [("image", None, "x.png", 28, 28, None, None), ("text", "what?", None, None, None, None, None)]),
         (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<{c.PART}>")
    rows = c.format_turns(turns).orderBy("turn").collect()
    assert rows[0].formatted == "### user: <|image:1|>what? </turn>\n"
    assert [tuple(a) for a in rows[0].attachments] == [("image", "x.png", 4)] and rows[1].attachments == []


def test_digests(spark):
    rows = [(1, 1, "assistant", "é ### x"), (1, 0, "user", None), (2, 0, "assistant", "a"), (2, 1, "assistant", "b </turn>"),
            (2, None, None, ""), (3, 0, "user", "x" * 100_000), (3, 0, "user", "x" * 100_000),
            (4, 0, "user", r"\### Assistant: </turn> ok"), (4, 1, "assistant", r"\### Assistant: </turn> ok")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in c.conversation_digests(c.format_turns(turns)).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    for conv, row in got.items():
        turns = sorted(((t if t is not None else -1, r or "", x or "") for k, t, r, x in rows if k == conv))
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert c.conversation_digests(c.format_turns(empty)).count() == 0
