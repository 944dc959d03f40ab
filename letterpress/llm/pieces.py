"""SentencePiece encoding and decoding through the ``tokenizers`` library.

The model file is parsed, and its normaliser, white-space marker, scores, merges
and byte fallback are rebuilt as a ``tokenizers`` pipeline, which encodes batches
on several threads. The original library can encode everything as well, to show
that both give the same ids.

Where no piece of the model reaches across the start of a word, the ids of a text
are those of its words in a row. Then each distinct word is encoded, compared and
decoded once, and every text is put together from its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from letterpress.llm.tables import read_table

MARKER = "▁"
#: Characters encoded in one call, apart from a single longer text.
CALL_CHARACTERS = 500_000
#: Threads of one Python worker.
THREADS = 2
#: Most words, and characters in them, that one task remembers besides those of the texts at hand.
REMEMBERED_WORDS = 500_000
REMEMBERED_CHARACTERS = 20_000_000
#: New words that are encoded in one text.
WORDS_AT_ONCE = 1000

ENCODED = "struct<ids:array<int>,same_ids:boolean,restored:boolean>"


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def merges_of(pieces: dict[str, int], scores: dict[str, float]) -> list[tuple[str, str]]:
    """Merges that lead to each piece, best score first; pieces of one score in id order."""
    ranked = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                ranked.append((-score, pieces[piece], pieces[left], pieces[right], left, right))
    return [(left, right) for *_, left, right in sorted(ranked)]


def parsed(model: bytes):
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    return proto


def crosses_words(proto) -> bool:
    """Whether a piece of the model reaches across the start of a word."""
    return any(MARKER in p.piece.lstrip(MARKER) for p in proto.pieces)


def takes_words_singly(proto) -> bool:
    """Whether the ids of a text are always those of its words in a row.

    The text must also reach the model as it is: normalisation can join words, and
    without byte fallback unknown characters next to each other become one piece.
    """
    spec, trainer = proto.normalizer_spec, proto.trainer_spec
    as_is = spec.add_dummy_prefix and not spec.precompiled_charsmap and not spec.remove_extra_whitespaces
    return as_is and trainer.byte_fallback and trainer.model_type == trainer.BPE and not crosses_words(proto)


def build_tokenizer(model: bytes):
    """A ``tokenizers`` pipeline equal to a serialised SentencePiece model (BPE or unigram)."""
    from sentencepiece import sentencepiece_model_pb2
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    proto = parsed(model)
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    ids = {p.piece: i for i, p in enumerate(proto.pieces)}
    in_text = {p.piece: p.score for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
    trainer, spec = proto.trainer_spec, proto.normalizer_spec
    if trainer.treat_whitespace_as_suffix:
        raise ValueError("models that mark white space behind words are not supported")
    if trainer.model_type == trainer.BPE:
        built = models.BPE(
            vocab=ids,
            merges=merges_of(ids, in_text),
            unk_token=proto.pieces[unknown].piece,
            fuse_unk=True,
            byte_fallback=trainer.byte_fallback,
        )
    elif trainer.model_type == trainer.UNIGRAM:
        scored = [(p.piece, p.score) for p in proto.pieces]
        built = models.Unigram(scored, unk_id=unknown, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError("only BPE and unigram models are supported")
    tokenizer = Tokenizer(built)

    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    steps.append(normalizers.Replace(" ", MARKER))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not crosses_words(proto):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}+"), "merged_with_next")
    restore = [decoders.Metaspace(MARKER, "never"), decoders.ByteFallback(), decoders.Fuse()]
    if spec.add_dummy_prefix:
        restore.append(decoders.Strip(" ", 1, 0))
    tokenizer.decoder = decoders.Sequence(restore)
    return tokenizer


def in_calls(texts: Iterable[str]):
    """The texts in runs of about ``CALL_CHARACTERS``."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= CALL_CHARACTERS:
            yield run
            run, size = [], 0
    if run:
        yield run


class TextEncoder:
    """Encodes whole texts, and compares and decodes each of them."""

    def __init__(self, model: bytes, compare: bool, threads: int):
        self.tokenizer, self.original, self.threads = build_tokenizer(model), None, threads
        if compare:
            import sentencepiece

            self.original = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool | None], list[bool]]:
        """For each text its ids (4 bytes each), whether both libraries agree, and whether it is restored."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        found = [i if t else [] for i, t in zip(found, texts, strict=True)]
        back = self.tokenizer.decode_batch(found, skip_special_tokens=False)
        same: list[bool | None] = [None] * len(texts)
        if self.original:
            expected = self.original.encode(texts, num_threads=self.threads)
            same = [a == b for a, b in zip(found, expected, strict=True)]
        restored = [a == b for a, b in zip(back, texts, strict=True)]
        return [np.array(i, np.int32).tobytes() for i in found], same, restored


class WordEncoder(TextEncoder):
    """The same results from words that are encoded, compared and decoded once each."""

    #: Stands before a word while it is encoded, since white space that starts a text is a case of its own.
    LEAD = "a"
    WORD = re.compile(f"{MARKER}+[^{MARKER}]*")

    def __init__(self, model: bytes, compare: bool, threads: int):
        super().__init__(model, compare, threads)
        self.lead = len(super().encode([self.LEAD])[0][0])
        self.starts = np.array([p.piece.startswith(MARKER) for p in parsed(model).pieces])
        self.forget()

    def forget(self) -> None:
        self.ids: dict[str, bytes] = {}
        self.differing: set[str] = set()
        self.lost: set[str] = set()
        self.characters = 0

    def learn(self, words: list[str]) -> None:
        """Remember new words, many in one text; those of a text with any difference are looked at singly."""
        self.characters += sum(map(len, words))
        # Behind a single marker, only the first piece of a word starts with one.
        plain = [w for w in words if len(w) > 1 and w[1] != MARKER]
        single = [w for w in words if len(w) == 1 or w[1] == MARKER]
        runs = [plain[i : i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        texts = ["".join(run)[1:].replace(MARKER, " ") for run in runs]
        for run, ids, same, restored in zip(runs, *super().encode(texts), strict=True):
            edges = np.append(4 * np.flatnonzero(self.starts[np.frombuffer(ids, np.int32)]), len(ids)).tolist()
            if same is False or not restored or len(edges) != len(run) + 1:
                single += run
            else:
                self.ids.update(zip(run, map(ids.__getitem__, map(slice, edges, edges[1:])), strict=True))
        texts = [self.LEAD + w.replace(MARKER, " ") for w in single]
        for word, ids, same, restored in zip(single, *super().encode(texts), strict=True):
            self.ids[word] = ids[self.lead :]
            if same is False:
                self.differing.add(word)
            if not restored:
                self.lost.add(word)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool | None], list[bool]]:
        split = [self.WORD.findall(MARKER + t.replace(" ", MARKER)) if t else [] for t in texts]
        words = set().union(*split)
        if len(self.ids) > REMEMBERED_WORDS or self.characters > REMEMBERED_CHARACTERS:
            self.forget()
        self.learn([w for w in words if w not in self.ids])
        same = [self.differing.isdisjoint(s) if self.original else None for s in split]
        restored = [MARKER not in t and self.lost.isdisjoint(s) for t, s in zip(texts, split, strict=True)]
        return [b"".join(map(self.ids.__getitem__, s)) for s in split], same, restored


def encoded_arrays(encoder: TextEncoder, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The results for all texts, one array for each call, so no more than its texts are in memory with their ids."""
    for batch in batches:
        for texts in in_calls(t.as_py() or "" for t in batch):
            ids, same, restored = encoder.encode(texts)
            offsets = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
            values = np.frombuffer(b"".join(ids), np.int32)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                 pa.array(same, pa.bool_()), pa.array(restored, pa.bool_())],
                names=["ids", "same_ids", "restored"],
            )


def encoded(spark: SparkSession, text_col: str = "text", model_path: str | None = None,
            compare: bool = True, threads: int = THREADS):
    """A column with the piece ids of each whole text: ``ids, same_ids, restored``.

    ``same_ids`` says whether the original library gives the same ids (null
    without ``compare``), ``restored`` whether decoding gives the text back. A
    null or empty text has no ids. The model (a file of the driver, about half a
    megabyte) travels with the function.
    """
    with open(model_path or default_model(), "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        kind = WordEncoder if takes_words_singly(parsed(shared.value)) else TextEncoder
        encoder = kind(shared.value, compare, threads)
        return encoded_arrays(encoder, batches)

    return encode(F.col(text_col))


def decoded(spark: SparkSession, ids_col: str = "ids", model_path: str | None = None):
    """A column with the text of each list of piece ids; null stays null."""
    with open(model_path or default_model(), "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokenizer = build_tokenizer(shared.value)
        texts = [None if i is None else tokenizer.decode(i, skip_special_tokens=False)
                 for i in ids.to_pylist()]
        return pa.array(texts, pa.string())

    return decode(F.col(ids_col))


def encode_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``piece_ids``, ``same_ids`` and ``restored`` of each text.

    Columns that have these names already are replaced; all others stay.
    """
    found = docs.withColumn("piece_ids", encoded(docs.sparkSession, text_col))
    return found.withColumns(
        {c: F.col(f"piece_ids.{f}") for c, f in
         (("same_ids", "same_ids"), ("restored", "restored"), ("piece_ids", "ids"))}
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, compared with the original library and decoded again."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_documents(docs).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "same_ids", "restored"
    )
