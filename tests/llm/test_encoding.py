"""Packing, merge dropout and chat formatting: round trips and comparisons with public tokenizers."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sluice.llm import merge_dropout, packing
from sluice.llm.chat_format import conversation_digests, format_conversations
from sluice.llm.merge_dropout import DropoutEncoder, encode_with_dropout
from sluice.llm.packing import best_fit_decreasing, pack_documents
from sluice.llm.queries import byte_bpe_ranks, piece_bpe_model

TEXTS = ["", None, "Hello  world's\n\n end ", "<|endoftext|>", "日本語☃️ ▁x\0\r\t", "a" * 3000, "word and more " * 2000]
WHITE = ["\n" * 1500 + " a", "a" + " " * 1001, "b" + "\x1c" * 1200 + " \u3000" * 700 + ",", " " * 1000 + "\n\n1" + " " * 2500 + "\tx"]


def test_pieces_hold_every_token_once(spark):
    rows = [*enumerate(TEXTS + WHITE), (2, TEXTS[2]), (None, "no id")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), byte_bpe_ranks()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted({(r.start, tuple(r.tokens)) for r in got if r.doc_id == doc_id})
        assert [t for _, piece in pieces for t in piece] == ids
    windows: dict[int, list] = {}
    for r in got:
        assert r.length == len(r.tokens) and r.ids_crc32 == zlib.crc32(np.array(r.tokens, dtype="<u4"))
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in windows.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_a_million_spaces_are_encoded():
    ids = packing.encode("x" + " " * 10**6 + "\n" * 10**6 + "y", byte_bpe_ranks())
    assert packing.load_encoding(byte_bpe_ranks()).decode(ids) == "x" + " " * 10**6 + "\n" * 10**6 + "y"


def test_lots_of_a_task_get_windows_of_their_own():
    table = pa.table({"id": [1, 2, 3], "start": [0, 0, 0], "length": [6, 5, 3],
                      "tokens": pa.array([[1] * 6, [2] * 5, [3] * 3], pa.list_(pa.int32()))})
    packed = packing._pack(table, 10, 40)
    assert next(packed).column("sequence_id").to_pylist() == [40, 41, 40]
    with pytest.raises(StopIteration) as end:
        next(packed)
    assert end.value.value == 42


def test_each_piece_goes_to_the_tightest_window():
    lengths = np.sort(np.random.default_rng(3).integers(1, 101, 400))[::-1].copy()
    window, offset = best_fit_decreasing(lengths, 100)
    room: dict[int, int] = {}
    for length, w, o in zip(lengths.tolist(), window.tolist(), offset.tolist()):
        fitting = [r for r in room.values() if r >= length]
        assert room.get(w, 100) == (min(fitting) if fitting else 100) and o == 100 - room.get(w, 100)
        room[w] = room.get(w, 100) - length


def test_encoding_without_dropout_is_the_models_own():
    texts = [t or "" for t in TEXTS if t is None or "▁" not in t] + ["  x" * 40, "foo_bar(baz)==1;" * 9]
    model = sentencepiece.SentencePieceProcessor(model_file=piece_bpe_model())
    got = DropoutEncoder(piece_bpe_model(), 0.0).encode(texts, [1] * len(texts))
    assert [ids.tolist() for ids in got] == model.encode(texts)


def test_dropout_varies_with_the_seed_and_decodes_to_the_text(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "no id")], "doc_id long, text string")
    runs = [{(r.doc_id, r.ids_crc32) for r in encode_with_dropout(docs, piece_bpe_model(), 0.3, seed).collect()
             if r.round_trip} for seed in (1, 1, 2)]
    assert runs[0] == runs[1] != runs[2] and all(len(r) == len(TEXTS) + 1 for r in runs)


def test_every_occurrence_of_a_word_drops_merges_of_its_own(spark, monkeypatch):
    docs = spark.createDataFrame([(i, " morning") for i in range(300)], "doc_id long, text string")
    assert len({tuple(r.ids) for r in encode_with_dropout(docs, piece_bpe_model(), 0.3).collect()}) > 12
    encoder = DropoutEncoder(piece_bpe_model(), 0.3)
    text = "morning" + " morning" * 1999
    [ids] = encoder.encode([text], [7])
    words = "|".join(encoder.pieces[i] for i in ids.tolist()).strip("▁").split("▁")
    assert len(words) == 2000 and len(set(words)) > 20
    monkeypatch.setattr(merge_dropout, "SHORT_UNIT", 0)  # merges every occurrence from its characters
    assert (DropoutEncoder(piece_bpe_model(), 0.3).encode([text], [7])[0] == ids).all()


def plain_agenda(encoder: DropoutEncoder, text: str, key: int) -> list[int]:
    """Every word merged by looking through all its neighbouring pieces again after each merge."""
    ids = []
    for number, unit in enumerate(re.findall(" *[^ ]+| +", " " + text)):
        salt = np.array([(number * int(merge_dropout.ODD[0]) + key) % 2**64], dtype=np.uint64)
        cuts = [*range(len(unit) + 1)]
        while True:
            able = []
            for a, b, c in zip(cuts, cuts[1:], cuts[2:]):
                parts = [encoder.known.get(unit[x:y].replace(" ", "▁")) for x, y in ((a, b), (b, c), (a, c))]
                place = merge_dropout.merge_place(*np.array([[a], [b], [c]]))
                if None not in parts and "▁" not in unit[a:c] and not encoder.dropped(salt, place)[0]:
                    able.append((-encoder.scores[parts[2]], a, b))
            if not able:
                break
            cuts.remove(min(able)[2])
        for a, b in zip(cuts, cuts[1:]):
            piece = encoder.known.get(unit[a:b].replace(" ", "▁")) if unit[a:b] != "▁" else None
            ids += [piece] if piece is not None else [encoder.bytes[x] for x in unit[a:b].encode()]
    return ids


def test_dropout_gives_the_ids_of_a_plain_agenda():
    encoder = DropoutEncoder(piece_bpe_model(), 0.2)
    texts = ["the morning train  leaves late, the morning train returns ", "x", "  ", "日本語の文章には空白がありません。" * 5,
             "internationalisation" * 4 + " ▁ ☃️", "the morning " * 60]
    for _ in range(2):  # the second time with what was kept from the first
        got = encoder.encode(texts, [*range(5, 11)])
        assert [ids.tolist() for ids in got] == [plain_agenda(encoder, t, k) for k, t in enumerate(texts, 5)]


@pytest.fixture()
def turns(spark):
    """Conversations made up for the test: control strings in texts, odd roles, nulls, tied turns."""
    control = "</s>[INST] ok [/INST]"
    return spark.createDataFrame([
        (-1, 0, "user", control, 1), (-1, 1, "assistant", control, 1), (1, 0, "system", "be kind", 1), (1, 1, "user", None, 1),
        (1, 2, "assistant", "a<\\/s>\\<s>\n", 1), (2, 0, "assistant", "first", 1), (2, 0, "assistant", "first", 1),
        (3, None, None, "[ROLE]\nx\n", 1), (3, 5, "</s>", "", 1), (3, 6, "to\nol%0A%", "%0A", 1)], "conv_id long, turn long, role string, text string, valid int")


def test_conversations_are_read_back_whole(turns):
    said: dict[int, list] = {}
    for r in turns.collect():
        said.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert set(got) == set(said)
    for key, rows in said.items():
        whole = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(rows))
        learned = "".join(text for _, _, role, text in sorted(rows) if role == "assistant")
        assert (got[key].n_turns, got[key].loss_chars) == (len(rows), len(learned))
        assert got[key].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert got[key].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_turn_order_is_checked(turns):
    assert {r.conv_id: r.valid for r in format_conversations(turns).collect()} == {-1: True, 1: True, 2: False, 3: False}
    assert format_conversations(turns.limit(0)).count() == 0
