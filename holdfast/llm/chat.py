r"""Formatting conversations of text, images, audio and documents for training.

A turn is written ``<|im_start|>role<|im_sep|>content<|im_end|>`` and a line feed. Its content is
its typed parts in order: text as it is, and a numbered placeholder such as ``<|image_1|>`` for each
attachment. Every control string begins with ``<|``, and no text can produce that: a ``<`` before
``|``, before ``\`` or at the end of a part is written ``<\``.

Everything is a built-in expression, and the turns are shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from holdfast.llm.documents import let
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import with_running_totals
from holdfast.session import materialize

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
TURNS_PER_SEGMENT = 1024

PART_SCHEMA = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "double",
    "height": "double",
    "seconds": "double",
    "pages": "double",
    "n_tokens": "bigint",
}

# The endings of the links that stand for an attachment of each type.
MEDIA_EXTENSIONS = {
    "image": "png|jpe?g|gif|webp",
    "audio": "mp3|wav|flac|ogg",
    "document": "pdf|docx?|pptx?|xlsx?",
}

_SEGMENT_KEY = ("conv_id", "segment")
_PLACEHOLDER_PATTERN = r"<\|[a-z]+_[0-9]+\|>"


@dataclass(frozen=True)
class PartVisitor:
    """Per type of part, how many tokens it expands to. Subclass it to fit another model.

    An image costs a thumbnail and each tile that covers it, audio costs by the second and a
    document by the page; an unknown size counts as one tile, second or page. Text is estimated from
    its bytes. A part that states its ``n_tokens`` is believed.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 600
    bytes_per_token: float = 4.0

    def visit(self, part: Column) -> Column:
        """A part's ``type`` and ``n_tokens``. Of unknown type, it is a document if it has a uri."""
        by_type = {
            "text": self.text,
            "image": self.image,
            "audio": self.audio,
            "document": self.document,
        }
        fallback = F.when(part["uri"].isNull(), "text").otherwise("document")
        kind = F.when(part["type"].isin(*by_type), part["type"]).otherwise(fallback)
        counts = [
            F.when(kind == name, expand(part)) for name, expand in by_type.items()
        ]
        return F.struct(
            kind.alias("type"), F.coalesce(part["n_tokens"], *counts).alias("n_tokens")
        )

    def text(self, part: Column) -> Column:
        return F.ceil(F.zeroifnull(F.octet_length(part["text"])) / self.bytes_per_token)

    def image(self, part: Column) -> Column:
        across, down = (
            _ceil_units(part[side] / self.tile_pixels) for side in ("width", "height")
        )
        return (1 + across * down) * self.tokens_per_tile

    def audio(self, part: Column) -> Column:
        return _ceil_units(part["seconds"]) * self.tokens_per_second

    def document(self, part: Column) -> Column:
        return _ceil_units(part["pages"]) * self.tokens_per_page


DEFAULT_VISITOR = PartVisitor()


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def parse_message_parts(text: Column) -> Column:
    """The typed parts of a plain message: its whole text, then each media file it links to."""
    endings = "|".join(MEDIA_EXTENSIONS.values())
    link = rf"""(?i)https?://[^\s<>"'()]{{1,2000}}\.(?:{endings})\b(?![./]\w)(?:\?[^\s<>"'()]+)?"""

    def attachment(uri: Column) -> Column:
        kinds = [
            F.when(uri.rlike(rf"(?i)\.({ending})(\?|$)"), kind)
            for kind, ending in MEDIA_EXTENSIONS.items()
        ]
        return _build_part(type=F.coalesce(*kinds), uri=uri)

    whole = F.coalesce(text.cast("string"), F.lit(""))
    attachments = F.transform(F.regexp_extract_all(whole, F.lit(link), 0), attachment)
    return F.concat(F.array(_build_part(type=F.lit("text"), text=whole)), attachments)


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = DEFAULT_VISITOR,
    learn_turn_end: bool = False,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and content as one row per conversation.

    ``parts`` is an array of structs with any of the fields of ``PART``; by default it is made from
    the column ``text``. A conversation of more than ``turns_per_segment`` turns goes on in further
    rows, numbered by ``segment``, so that no row or task has to hold it whole.

    A row has ``n_turns``, the ``formatted`` text, its ``n_tokens`` with attachments expanded, the
    ``attachments`` (number, type, uri, span of the placeholder, tokens), and ``loss_spans``: what
    the assistant wrote, with the end of its turn if ``learn_turn_end``. Spans are in code points.

    Turns are ordered by number, null last, then by role and content. Repeated rows are all written.
    A null role or text is empty, as is a null part or list of parts, and the rows without a
    ``conv_id`` are one conversation. An empty table gives no rows; other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        (
            parse_message_parts(F.col("text"))
            if parts is None
            else _conform_parts(turns, parts)
        ).alias("parts"),
    )
    in_order = Window.partitionBy(*_SEGMENT_KEY).orderBy(*_turn_order())
    pieces = (
        _with_segment(rows, turns_per_segment)
        .withColumn("turn", F.row_number().over(in_order))
        .select(*_SEGMENT_KEY, "turn", F.posexplode(_pieces(visitor, learn_turn_end)))
        .select(*_SEGMENT_KEY, "turn", "pos", "col.*")
    )
    so_far = Window.partitionBy(*_SEGMENT_KEY).orderBy("turn", "pos")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placeholder = F.format_string("<|%s_%d|>", "type", "number")
    placed = (
        pieces.withColumn("is_attachment", F.isnull("content"))
        .withColumn("number", F.count_if("is_attachment").over(so_far))
        .withColumn("content", F.coalesce("content", placeholder))
        .withColumn("end", F.sum(F.length("content")).over(so_far))
        .withColumn("start", F.col("end") - F.length("content"))
    )

    def in_place(condition: str, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.expr(condition), F.struct(*fields)))
        )

    attachments = in_place(
        "is_attachment", "number", "type", "uri", "start", "end", "n_tokens"
    )
    return placed.groupBy(*_SEGMENT_KEY).agg(
        F.max("turn").cast("bigint").alias("n_turns"),
        F.array_join(in_place("start < end", "start", "content")["content"], "").alias(
            "formatted"
        ),
        F.sum("n_tokens").alias("n_tokens"),
        attachments.alias("attachments"),
        in_place("is_learned AND start < end", "start", "end").alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its turns, each a ``role`` and its unescaped ``text``."""

    def turn(halves: Column) -> Column:
        text = unescape(F.regexp_replace(halves[1], _PLACEHOLDER_PATTERN, ""))
        return F.struct(unescape(halves[0]).alias("role"), text.alias("text"))

    bodies = F.regexp_extract_all(
        formatted, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E")
    )
    return F.transform(
        bodies, lambda body: let(F.split(body, rf"\Q{ROLE_END}\E", 2), turn)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""

    def cut(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return unescape(F.substring(formatted, start + 1, end - start))

    return F.array_join(F.transform(loss_spans, cut), "")


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("parts")]


def _with_segment(rows: DataFrame, size: int) -> DataFrame:
    """Number the turns of long conversations by a distributed sort, and cut them into segments."""
    key = F.xxhash64("conv_id").alias("key")
    long_ones = materialize(
        rows.groupBy(key).count().filter(F.col("count") > size), "long-chats"
    )
    first_segment = F.lit(0).cast("bigint")
    if long_ones.isEmpty():
        return rows.withColumn("segment", first_segment)
    keyed = rows.select("*", key, F.monotonically_increasing_id().alias("copy"))
    marked = lookup_join(keyed, long_ones, ["key"], "copy", "left").withColumn(
        "n", F.lit(1)
    )
    numbered = with_running_totals(
        marked.filter("count IS NOT NULL"),
        ["n"],
        [*_turn_order(), "copy"],
        by=["conv_id"],
    )
    cut = numbered.selectExpr(*rows.columns, f"(running_n - 1) div {size} AS segment")
    return cut.union(
        marked.filter("count IS NULL").select(*rows.columns, first_segment)
    )


def _pieces(visitor: PartVisitor, learn_turn_end: bool) -> Column:
    """A turn's markers and parts in order. An attachment's content waits for its number."""
    is_trained = F.col("role") == TRAINED_ROLE

    def piece(part: Column) -> Column:
        visited = visitor.visit(part)
        is_text = visited["type"] == "text"
        return F.struct(
            F.when(is_text, escape(part["text"])).alias("content"),
            (is_text & is_trained).alias("is_learned"),
            visited["n_tokens"].alias("n_tokens"),
            visited["type"].alias("type"),
            part["uri"].alias("uri"),
        )

    def marker(
        content: Column | str, n_tokens: Column | int, is_learned: Column | bool
    ) -> Column:
        return F.struct(
            F.lit(content).alias("content"),
            F.lit(is_learned).alias("is_learned"),
            F.lit(n_tokens).cast("bigint").alias("n_tokens"),
            *(F.lit(None).cast("string").alias(name) for name in ("type", "uri")),
        )

    header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END))
    return F.concat(
        F.array(
            marker(header, 2 + visitor.text(_build_part(text=F.col("role"))), False)
        ),
        F.transform("parts", piece),
        F.array(
            marker(TURN_END, 1, is_trained & learn_turn_end), marker("\n", 1, False)
        ),
    )


def _conform_parts(turns: DataFrame, parts: Column) -> Column:
    """Give the caller's parts all the fields of ``PART``."""
    kind = turns.select(parts).schema[0].dataType
    if not isinstance(kind, ArrayType) or not isinstance(kind.elementType, StructType):
        raise ValueError(
            f"The parts must be an array of structs, not {kind.simpleString()}"
        )
    names = [name for name in kind.elementType.names if name in PART_SCHEMA]
    typed = F.transform(
        parts, lambda part: _build_part(**{name: part[name] for name in names})
    )
    return F.coalesce(typed, F.array())


def _build_part(**fields: Column) -> Column:
    typed = (
        F.lit(fields.get(name)).cast(kind).alias(name)
        for name, kind in PART_SCHEMA.items()
    )
    return F.struct(*typed)


def _ceil_units(amount: Column) -> Column:
    """Round up; an amount that is missing, not positive or absurd is one unit."""
    return F.when((amount > 0) & (amount < 1e7), F.ceil(amount)).otherwise(1)
