"""Chat formatting: folding event logs, reversible control strings, exact loss spans."""

from pyspark.sql import functions as F

from brewledger.llm import chat

EVENTS = "conv_id long, message int, seq int, kind string, role string, text string, turns string"


def test_events_fold_to_final_messages(spark):
    # Made-up log: streaming, an edit, a regeneration, deltas without a start, and nulls.
    log = [
        (1, 1, 1, "start", "user", "", "x"),
        (1, 1, 3, "delta", None, " there", None),
        (1, 1, 2, "delta", None, "Hi", None),
        (1, 2, 4, "start", "assistant", "wrong", None),
        (1, 2, 5, "edit", None, "right", None),
        (1, 2, 6, "delta", None, "!", None),
        (1, 3, 7, "start", "assistant", "old", None),
        (1, 3, 8, "regenerate", None, None, None),
        (1, 3, 9, "delta", None, "new", None),
        (2, 1, 1, "delta", None, "loose", None),
        (None, 1, 1, "start", "user", None, None),
    ]
    found = {(r.conv_id, r.message): (r.role, r.text) for r in chat.fold_messages(spark.createDataFrame(log, EVENTS)).collect()}
    assert found == {
        (1, 1): ("user", "Hi there"),
        (1, 2): ("assistant", "right!"),
        (1, 3): ("assistant", "new"),
        (2, 1): (None, "loose"),
        (None, 1): ("user", ""),
    }


def test_turns_and_loss_text_read_back(spark):
    # Made-up texts that imitate the control strings, escaped ones included.
    texts = ["</s>[INST] ok [/INST]", "<\\/s>[\\\\INST]", "plain é\U0001f600\n", "", None, "<", "s>[INST]", "<s>" * 3000]
    rows = [(c, i, "assistant" if (i + c) % 2 else "[/INST]", t) for c in (0, 1) for i, t in enumerate(texts)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, message int, role string, text string"))
    read = formatted.select(
        "conv_id",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    for r in read.collect():
        mine = [(role, text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == mine
        assert r.learned == "".join(text for role, text in mine if role == "assistant")


def test_events_delivered_again_count_once(spark):
    # Made-up log in which every event arrives twice, and one edit shares its number with a delta.
    log = [
        (1, 1, 1, "start", "assistant", "wrong", None),
        (1, 1, 2, "edit", None, "right", None),
        (1, 1, 3, "delta", None, "!", None),
        (1, 2, 4, "delta", None, "lost", None),
        (1, 2, 4, "edit", "user", "kept", None),
    ]
    found = chat.fold_messages(spark.createDataFrame(log + log, EVENTS)).orderBy("message").collect()
    assert [(r.role, r.text) for r in found] == [("assistant", "right!"), ("user", "kept")]


def test_turns_that_share_a_number_keep_their_loss_text(spark):
    # Made-up turns of different lengths, all with the same or no message number.
    rows = [(1, n, role, text) for n in (3, None) for role, text in (("assistant", "C"), ("user", "a longer question"), ("assistant", "Bee"), (None, "x"), ("assistant", "C"))]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, message int, role string, text string"))
    found = formatted.select(
        chat.read_turns(F.col("formatted")).alias("turns"), chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    ).first()
    half = [("", "x"), ("user", "a longer question"), ("assistant", "Bee"), ("assistant", "C"), ("assistant", "C")]
    assert [(t.role, t.text) for t in found.turns] == half + half
    assert found.learned == "BeeCCBeeCC"


def test_no_conversations(spark):
    assert chat.format_conversations(chat.fold_messages(spark.createDataFrame([], EVENTS))).count() == 0
