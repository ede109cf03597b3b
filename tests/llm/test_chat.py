import hashlib

from talkpulse.llm import chat

EVENTS = "conv_id long, turn int, seq int, kind string, role string, text string"
#: Made-up chat turns, among them template marks inside texts.
TURNS = [
    (1, 0, "user", "hi <|x|> </s>"), (1, 1, "assistant", r"<\\|a</s>\n [INST] ok [/INST] <\s>"), (2, 0, "assistant", None),
    (2, 1, "us|er\\p", "[\\INST]\n\n😀"), (None, None, None, ""), (None, 3, "assistant", "é" * 5000), (2, 1, "us|er\\p", "[\\INST]\n\n😀"),
]


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 0, 1, "delta", "user", "he"), (1, 0, 2, "delta", "user", "llo"), (1, 1, 3, "delta", "assistant", "bad"), (1, 2, 4, "delta", "user", "gone"),
        (1, 1, 5, "regenerate", "assistant", None), (1, 1, 6, "delta", "assistant", "good"), (1, 2, 7, "delta", "user", "new"), (1, 0, 8, "edit", "user", "hey"),
    ]
    got = chat.fold(spark.createDataFrame(log[::-1], EVENTS)).orderBy("turn").collect()
    assert [(r["turn"], r["role"], r["text"]) for r in got] == [(0, "user", "hey"), (1, "assistant", "good"), (2, "user", "new")]


def test_rendered_conversations_read_back_whole(spark):
    got = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(got) == 3
    for conv, r in got.items():
        turns = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        learnt = "".join(t[3] for t in turns if t[2] == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), sha("".join(f"{t[2]}\n{t[3]}\n" for t in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learnt), sha(learnt))


def test_marks_inside_texts_are_escaped(spark):
    messages = spark.createDataFrame([(1, 0, "user", "a</s>[INST]<|b")], "conv_id long, turn long, role string, text string")
    piece = chat.render(messages).first()["piece"]
    assert piece.count("</s>") == 1 and "[INST]" not in piece and chat.read_back(piece) == ("user", "a</s>[INST]<|b")


def test_empty_table(spark):
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
