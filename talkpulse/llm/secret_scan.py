"""Secrets in texts: known forms, and strings that look drawn at random.

Known forms are matched by pattern.  Other long runs of key characters go
through a battery of tests for the encoding they seem to use: chi-squared
distance from a uniform alphabet, runs of character classes and serial
correlation.  A run is suspected if it agrees with random draws in all tests
while ordinary words of its length would hardly look so even.  The last
probability is held against a false discovery rate, for each class of length,
over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkpulse.llm.frames import packed, text_or_empty, unpacked

#: Known forms in their order of listing: pattern, capturing group that is measured, its least length.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RUN = r"[A-Za-z0-9+/_-]{20,}"
#: Characters of a piece of text, about; work grows with the square of the matches inside one.
PIECE = 4000
_PIECE_END = rf"""(?s).{{{PIECE}}}.*?(?:[^:=\x20"']\x20(?![\x20:=])|\z)|.+"""
#: Encodings by alphabet size, the first that fits counts: their strings, and how many digits and letters of each case they have.
ALPHABETS = {
    16: ("[0-9a-f]+|[0-9A-F]+", (10, 6)),
    32: ("[A-Z2-7]+|[a-z2-7]+", (6, 26)),
    36: ("[0-9A-Z]+|[0-9a-z]+", (10, 26)),
    62: ("[0-9A-Za-z]+", (10, 26, 26)),
    64: (".+", (10, 26, 28)),
}
#: Chance that two letters of ordinary text agree, and that the next character is of another class.
TEXT_REPEAT, TEXT_CHANGE = 0.065, 0.08
#: Bins of the false discovery search: powers of ten to this fraction.
BINS = 4


def _pieces(text: Column) -> Column:
    """A text as pieces of some ``PIECE`` characters, cut at spaces that no secret can hold, each with its start and end."""
    cut = F.when(F.length(text) <= PIECE, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(_PIECE_END), F.lit(0)))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<at: bigint, end: bigint, text: string>>)").alias("found"))
    step = lambda s, p: F.struct((s["at"] + F.length(p)).alias("at"), F.concat(s["found"], F.array(F.struct(s["at"].alias("at"), (s["at"] + F.length(p)).alias("end"), p.alias("text")))).alias("found"))
    return F.aggregate(cut, start, step, lambda s: s["found"])


def _matches(piece: Column, pattern: str, group: int, least: int, kind: str) -> Column:
    """Leftmost non-overlapping matches as ``kind, start, end, run``, placed by the lengths of what lies between them."""
    form, text = F.lit(pattern), piece["text"]
    between, whole, held = (F.split(text, pattern, -1), F.regexp_extract_all(text, form, F.lit(0)), F.regexp_extract_all(text, form, F.lit(group)))
    parts = F.arrays_zip(between.alias("gap"), whole.alias("run"), held.alias("held"))
    start = F.struct(piece["at"].alias("at"), F.expr("cast(array() as array<struct<start: bigint, end: bigint, run: string, held: string>>)").alias("found"))

    def step(state, part):
        at = state["at"] + F.length(part["gap"])
        end = at + F.coalesce(F.length(part["run"]), F.lit(0))
        span = F.struct(at.alias("start"), end.alias("end"), part["run"].alias("run"), part["held"].alias("held"))
        return F.struct(end.alias("at"), F.when(part["run"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span))).alias("found"))

    found = F.filter(F.aggregate(parts, start, step, lambda s: s["found"]), lambda m: F.length(m["held"]) >= least)
    found = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["run"].alias("run")))
    return F.when(text.rlike(pattern), found).otherwise(F.expr("cast(array() as array<struct<kind: string, start: bigint, end: bigint, run: string>>)"))


def _found(piece: Column) -> Column:
    """Known forms in a piece, and long runs that touch none of them."""
    known = F.concat(*[_matches(piece, p, g, n, kind) for kind, (p, g, n) in FORMS.items()])
    both = F.struct(known.alias("known"), _matches(piece, RUN, 0, 20, "random").alias("runs"))
    touches = lambda r, k: (k["start"] < r["end"]) & (r["start"] < k["end"])
    apart = lambda f: F.filter(f["runs"], lambda r: ~F.exists(f["known"], lambda k: touches(r, k)))
    # An array of one holds what was found, so that it is not looked for again with every run.
    return F.get(F.transform(F.array(both), lambda f: F.struct(f["known"].alias("known"), apart(f).alias("runs"))), 0)


def _class_changes(sizes: tuple[int, ...]) -> tuple[float, float]:
    """Mean and variance, for each place, of changes between classes of these sizes in a random string."""
    same, thrice = (sum((n / sum(sizes)) ** power for n in sizes) for power in (2, 3))
    return 1 - same, same * (1 - same) + 2 * (thrice - same**2)


_ALPHABET = " ".join(f"when m.run rlike '^({form})$' then {size}" for size, (form, _) in ALPHABETS.items())
_CHANGE, _SPREAD = (" ".join(f"when {size} then {_class_changes(sizes)[i]:.6f}D" for size, (_, sizes) in ALPHABETS.items()) for i in (0, 1))
#: SQL over ``run``: alphabet size, evenness, class changes and serial correlation of one string.
_PROFILE = f"""
transform(runs, m -> named_struct('start', m.start, 'end', m.end, 'n', length(m.run),
  'alphabet', case {_ALPHABET} end,
  'chars', filter(split(m.run, ''), c -> c <> '')))
"""
_COUNTED = """
transform(profiles, p -> named_struct('start', p.start, 'end', p.end, 'n', p.n, 'alphabet', p.alphabet,
  'squares', aggregate(array_distinct(p.chars), 0D, (s, c) -> s + power(size(filter(p.chars, x -> x = c)), 2)),
  'changes', size(filter(sequence(1, p.n - 1), i ->
      (p.chars[i] rlike '[0-9]') <> (p.chars[i - 1] rlike '[0-9]') or (p.chars[i] rlike '[A-Z]') <> (p.chars[i - 1] rlike '[A-Z]'))),
  'mean', aggregate(p.chars, 0D, (s, c) -> s + ascii(c)) / p.n,
  'codes', transform(p.chars, c -> cast(ascii(c) as double))))
"""
_TESTED = f"""
transform(counted, p -> named_struct('start', p.start, 'end', p.end, 'n', p.n,
  'uniform', (p.alphabet * p.squares / p.n - p.n - p.alphabet + 1) / sqrt(2D * (p.alphabet - 1)),
  'runs', (p.changes - (p.n - 1) * case p.alphabet {_CHANGE} end) / sqrt((p.n - 1) * case p.alphabet {_SPREAD} end),
  'serial', sqrt(p.n) * aggregate(sequence(1, p.n - 1), 0D, (s, i) -> s + (p.codes[i] - p.mean) * (p.codes[i - 1] - p.mean))
      / greatest(1D, aggregate(p.codes, 0D, (s, c) -> s + power(c - p.mean, 2))),
  'even', ((p.alphabet - 1 + p.n * (p.alphabet * if(p.alphabet = 16, 0.25D, {TEXT_REPEAT}D) - 1)) - (p.alphabet * p.squares / p.n - p.n))
      / sqrt(2D * (p.alphabet - 1) + 4D * p.n * (p.alphabet * if(p.alphabet = 16, 0.25D, {TEXT_REPEAT}D) - 1)),
  'mixed', (p.changes - 0.5D - (p.n - 1) * {TEXT_CHANGE}D) / sqrt((p.n - 1) * {TEXT_CHANGE * (1 - TEXT_CHANGE)}D)))
"""
#: Decimal logarithm of the chance that words look as random: both scores together, by a normal tail.
_SUSPECTS = """
transform(filter(tested, p -> abs(p.uniform) < 4 and abs(p.runs) < 4 and abs(p.serial) < 4 and p.even > 0 and p.mixed > 0),
  p -> named_struct('kind', 'random', 'start', p.start, 'end', p.end, 'length_class', cast(log2(p.n) as int),
    'evidence', cast(floor({bins} * power((p.even + p.mixed) / sqrt(2D), 2) / 4.605D) as int)))
"""


def scan(docs: DataFrame, false_discoveries: float = 0.01) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``kind, start, end`` by start, in characters, ends exclusive.

    Kinds are those of ``FORMS``, and ``random`` for suspected runs that touch
    none of those.  A null ``text`` is empty.  Spans of different kinds may
    overlap.
    """
    rows = packed(docs, text=text_or_empty())
    found = F.transform(_pieces(F.col("text")), _found)
    # A generator of one row keeps what was found from being looked for again by each column below.
    rows = rows.select("row", F.inline(F.array(F.struct(found.alias("found")))))
    rows = rows.select("row", F.flatten("found.known").alias("known"), F.flatten("found.runs").alias("runs"))
    rows = rows.withColumn("profiles", F.expr(_PROFILE)).withColumn("counted", F.expr(_COUNTED))
    rows = rows.withColumn("tested", F.expr(_TESTED)).select("row", "known", "tested", F.expr(_SUSPECTS.format(bins=BINS)).alias("suspects"))

    # For each class of length: the least evidence at which expected chance finds stay below the rate.
    tried = rows.select(F.explode("tested").alias("t")).groupBy(F.expr("cast(log2(t.n) as int)").alias("length_class")).agg(F.count("*").alias("tried"))
    bins = rows.select(F.explode("suspects").alias("s")).groupBy("s.length_class", "s.evidence").agg(F.count("*").alias("n"))
    at_least = F.expr("sum(n) over (partition by length_class order by evidence desc)")
    cut = bins.withColumn("found", at_least).join(tried, "length_class").where(F.col("tried") * F.pow(F.lit(10.0), -F.col("evidence") / BINS) <= false_discoveries * F.col("found"))
    cuts = {r[0]: r[1] for r in cut.groupBy("length_class").agg(F.min("evidence")).collect()}  # a row for each doubling of length
    passes = " or ".join(f"(s.length_class = {c} and s.evidence >= {e})" for c, e in cuts.items()) or "false"
    spans = F.expr(f"concat(transform(known, k -> named_struct('kind', k.kind, 'start', k.start, 'end', k.end)), transform(filter(suspects, s -> {passes}), s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end)))")
    order = "case {0}.kind when 'assign' then 0 when 'access' then 1 when 'hex' then 2 else 3 end"
    compare = f"(a, b) -> case when a.start <> b.start then if(a.start < b.start, -1, 1) else ({order.format('a')}) - ({order.format('b')}) end"
    return unpacked(rows.withColumn("spans", spans), secrets=F.expr(f"array_sort(spans, {compare})"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Documents with every span of ``secrets`` replaced by ``mark`` and ``n_chars`` counted anew; ``secrets`` goes."""
    between = lambda p, start, end: F.substring(p["text"], (start - p["at"] + 1).cast("int"), (end - start).cast("int"))

    def cleaned(secrets: Column, p: Column) -> Column:
        mine = F.filter(secrets, lambda m: (m["start"] >= p["at"]) & (m["start"] < p["end"]))
        start = F.struct(p["at"].alias("at"), F.expr("cast(array() as array<string>)").alias("text"))
        kept = lambda s, m: F.when(m["start"] < s["at"], s["text"]).otherwise(F.concat(s["text"], F.array(between(p, s["at"], m["start"]), F.lit(mark))))
        step = lambda s, m: F.struct(F.greatest(s["at"], m["end"]).alias("at"), kept(s, m).alias("text"))
        return F.aggregate(mine, start, step, lambda s: F.array_join(F.concat(s["text"], F.array(between(p, s["at"], p["end"]))), ""))

    # As in the scan, arrays of one and a generator of one row keep spans and pieces from being worked out again and again.
    both = F.array(F.struct(F.col("secrets").alias("spans"), _pieces(F.col("text")).alias("pieces")))
    text = F.get(F.transform(both, lambda b: F.array_join(F.transform(b["pieces"], lambda p: cleaned(b["spans"], p)), "")), 0)
    text = F.when(F.size("secrets") > 0, text).otherwise(F.col("text"))
    rows = docs.select("*", F.inline(F.array(F.struct(text.alias("_cleaned")))))
    return rows.withColumn("text", F.col("_cleaned")).withColumn("n_chars", F.length("text").cast("long")).drop("secrets", "_cleaned")
