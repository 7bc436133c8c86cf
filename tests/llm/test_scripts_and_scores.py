"""Near copies in scripts without spaces, and token counts under a unigram model's own scores."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from hourloom.llm import near_duplicates, token_counts


def test_near_copies_without_spaces_link(spark):
    # made-up texts of random Han letters, and of Thai ones with an edit near the end
    pick = random.Random(4)
    han = "".join(chr(pick.randint(0x4E00, 0x9FFF)) for _ in range(400))
    thai = "".join(chr(pick.randint(0x0E01, 0x0E2E)) for _ in range(400))
    texts = [han, han[:200] + "中" + han[201:], han[::-1], thai, thai[:380] + "x" + thai[381:], None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {0: (0, 1), 1: (0, 1), 2: (2, 0), 3: (3, 1), 4: (3, 1), 5: (5, 0)}


def test_counts_follow_the_scores_of_a_unigram_model(tmp_path):
    pytest.importorskip("google.protobuf")
    from sentencepiece import sentencepiece_model_pb2 as proto

    pick = random.Random(5)
    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    kinds = proto.ModelProto.SentencePiece
    special = [("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)]
    for piece, kind in special + [(f"<0x{byte:02X}>", kinds.BYTE) for byte in range(256)]:
        model.pieces.add(piece=piece, score=0, type=kind)
    # made-up pieces with made-up scores
    pieces = {"▁"} | set("abcd") | {pick.choice(["", "▁"]) + "".join(pick.choices("abcd", k=pick.randint(1, 5))) for _ in range(300)}
    for piece in sorted(pieces):
        model.pieces.add(piece=piece, score=-pick.uniform(2, 12), type=kinds.NORMAL)
    path = tmp_path / "made_up.model"
    path.write_bytes(model.SerializeToString())
    encoder = sentencepiece.SentencePieceProcessor(model_file=str(path))
    counts = token_counts.WordCounts(token_counts.unigram_vocabulary(str(path)))
    for _ in range(500):
        # The encoder marks the first word even behind a space; counts take the space for its mark.
        text = "".join(pick.choices("aaabbbcccddd  é漢", k=pick.randint(1, 60))).lstrip()
        assert counts.text(text) == len(encoder.encode(text)), text
