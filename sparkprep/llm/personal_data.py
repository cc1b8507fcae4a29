"""Personal data in texts, with SQL functions and boosted trees only.

Four kinds have exact rules: e-mail addresses, IP addresses, card numbers and phone numbers.
Wider patterns propose further places that may be numbers or addresses of people, such as local
phone numbers and addresses written with (at) and (dot). Boosted trees learn from labelled
examples, by the form of a place and the words before it, which of them are; those that score
above a calibrated threshold are added.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.llm.personal_examples import labelled_places
from sparkprep.session import reliable_checkpoint

# A match may start where a run of its first characters starts or where the last match ended;
# other starts cannot come first. Possessive quantifiers keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A text without these characters cannot hold a match.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
DIGITS = "regexp_replace(s.text, '[^0-9]', '')"
VALID = {
    "email": "true",
    "ip": "forall(split(s.text, '[.]'), p -> p rlike '^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$')",
    "card": f"""length({DIGITS}) between 12 and 19 and aggregate(sequence(1, length({DIGITS})), 0, (sum, i) -> sum +
        if(i % 2 = 1, 1, 2) * int(substr(reverse({DIGITS}), i, 1)) - if(i % 2 = 0 and substr(reverse({DIGITS}), i, 1) > '4', 9, 0)) % 10 = 0""",
    "phone": f"length({DIGITS}) between 9 and 15",
}
PROPOSED = {
    "number": r"(?<![0-9A-Za-z])\(?[0-9][0-9 ().:/-]{6,40}[0-9](?![0-9A-Za-z])",
    "contact": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,64}+(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]{1,64}+)*+",
}
# Words before a place that announce a phone number or an address, and those that announce another number.
CONTACT = ("(?iu)(?:tel|fono?|phone|téléphone|fax|mobile?|móvil|handy|cell|call|ruf|appele[rz]|llam[ae]|mail|contact[oe]?|kontakt)"
           "(?:[^a-z]*(?:number|nummer|nr|no|me|us|at|on|is|unter|au|le|al))*[^a-z0-9]*$")
IDENTIFIER = ("(?iu)(?:isbn|issn|iban|order|invoice|ref|id|version|ticket|card|account|konto|rechnung|bestell|facture|commande|factura|pedido|number|nummer|nr|no)"
              "(?:[^a-z]*(?:number|nummer|nr|no))*[^a-z0-9]*$")
GROUPS = "filter(split(s.text, '[^0-9]+'), g -> g <> '')"
FEATURES = {
    "contact": "int(s.text rlike '[@a-zA-Z]')",
    "digits": f"length({DIGITS})",
    "groups": f"size({GROUPS})",
    "first": f"coalesce(length(get({GROUPS}, 0)), 0)",
    "second": f"coalesce(length(get({GROUPS}, 1)), 0)",
    "last": f"coalesce(length(try_element_at({GROUPS}, -1)), 0)",
    "longest": f"coalesce(array_max(transform({GROUPS}, g -> length(g))), 0)",
    "bracket": "int(s.text rlike '^[0-9 ]*[(]')",
    "dot": "int(contains(s.text, '.'))",
    "colon": "int(contains(s.text, ':'))",
    "zero": "int(s.text rlike '^[(]?0')",
    "year": "int(s.text rlike '(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])')",
    "domain": "int(s.text rlike '(?:[.]|.dot. ?)[A-Za-z]{2,}$')",
    "cue": f"case when s.before rlike '{CONTACT}' then 2 when s.before rlike '{IDENTIFIER}' then 0 else 1 end",
}


def spans_of(text: Column, pattern: str, block: int = 256) -> Column:
    """Every match of ``pattern`` as (start, end, text, before), places in characters. The parts
    between the matches give the places and the context.

    Places are summed up within blocks of matches, then over the blocks, because every step of a
    sum copies the list it adds to.
    """
    spans = "array<struct<start:int,end:int,text:string,before:string>>"
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {spans})").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["part"])
        end = begin + F.length(pair["match"])
        item = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("text"), F.right(pair["part"], F.lit(20)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(item)).alias("spans"))

    def append(state: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["text"].alias("text"), s["before"].alias("before")))
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["spans"], moved).alias("spans"))

    def summed(pairs: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(1), F.size(pairs) + 1, F.lit(block)), lambda first: first <= F.size(pairs))
        parts = F.transform(firsts, lambda first: F.aggregate(F.slice(pairs, first, F.lit(block)), start, add))
        return F.aggregate(parts, start, append, lambda state: state["spans"])

    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda match, part: F.struct(match.alias("match"), part.alias("part")))
    # The list is bound to a name by the outer transform, so that no block finds the matches again.
    return F.get(F.transform(F.array(F.filter(pairs, lambda p: p["match"].isNotNull())), summed), F.lit(0))


def _propose(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_wide``: the proposed places in ``_text`` and their features."""
    for kind, pattern in PROPOSED.items():
        rows = rows.withColumn(f"_{kind}", spans_of(F.col("_text"), pattern))
    features = ", ".join(f"'{name}', {value}" for name, value in FEATURES.items())
    wide = [f"transform(_{kind}, s -> named_struct('start', s.start, 'kind', {n + len(PATTERNS)}, 'end', s.end, 'f', named_struct({features})))"
            for n, kind in enumerate(PROPOSED)]
    return rows.withColumn("_wide", F.expr(f"concat({', '.join(wide)})"))


def _score(model: GBTClassificationModel, places: DataFrame) -> DataFrame:
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(places)
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1])


def learn_places(spark: SparkSession, precision: float = 0.95, trees: int = 20) -> tuple[GBTClassificationModel, float]:
    """Boosted trees for proposed places, and the score from which a place counts.

    Every fourth labelled example is held back from the trees. The threshold is the lowest score
    above which personal data make up the share ``precision`` of the examples held back.
    """
    examples = json.dumps([{"text": text, "label": label, "held": i % 4 == 0} for i, (text, label) in enumerate(labelled_places())])
    rows = spark.range(1, numPartitions=1).select(F.explode(F.from_json(F.lit(examples), "array<struct<text:string,label:double,held:boolean>>")).alias("e"))
    places = reliable_checkpoint(_propose(rows.select(F.col("e.text").alias("_text"), "e.label", "e.held"))
                                 .select("label", "held", F.explode("_wide").alias("w")).select("label", "held", "w.f.*"))
    fitted = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(places.where("not held"))
    model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=1).fit(fitted)
    share = F.avg("label").over(Window.orderBy(F.desc("score")))
    limit = _score(model, places.where("held")).withColumn("share", share).where(F.col("share") >= precision).agg(F.min("score")).first()[0]
    return model, 1.0 if limit is None else limit


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, plus ``base`` and ``spans``: arrays of (start, kind,
    end) in characters, end exclusive, ordered by start and by kind as in ``PATTERNS`` and
    ``PROPOSED``. ``kind`` is the place in that list, ``base`` holds the exact rules' matches and ``spans`` those and the added ones.

    Matches of one exact rule do not overlap. Added ones overlap no exact match. Null and
    empty texts have none. Columns named like a result are replaced.
    """
    keep = [c for c in docs.columns if c.lower() not in ("base", "spans", text_col.lower())]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    raw = docs.select(*keep, text.alias("_text"))
    for kind, pattern in PATTERNS.items():
        places = spans_of(F.col("_text"), pattern)
        raw = raw.withColumn(f"_{kind}", F.when(F.contains("_text", F.lit(NEEDED[kind])), places))
    exact = [f"transform(filter(coalesce(_{kind}, array()), s -> {VALID[kind]}), s -> named_struct('start', s.start, 'kind', {n}, 'end', s.end))"
             for n, kind in enumerate(PATTERNS)]
    found = reliable_checkpoint(_propose(raw).select(
        *keep, F.monotonically_increasing_id().alias("_row"),
        F.array_sort(F.expr(f"concat({', '.join(exact)})")).alias("base"), "_wide"))

    # Exact matches in blocks with the range that they span, so that a place is compared with near ones only.
    blocks = """transform(filter(sequence(1, size(base) + 1, 256), i -> i <= size(base)), i -> slice(base, i, 256))"""
    ranges = f"transform({blocks}, g -> named_struct('start', g[0].start, 'end', array_max(transform(g, b -> b.end)), 'items', g))"
    free = f"""transform(array({ranges}), all -> filter(_wide, w -> not exists(all, g ->
        g.start < w.end and w.start < g.end and exists(g.items, b -> b.start < w.end and w.start < b.end))))[0]"""
    places = found.select("_row", F.explode(F.expr(free)).alias("w"))
    model, limit = learn_places(docs.sparkSession)
    added = (_score(model, places.select("_row", "w.start", "w.kind", "w.end", "w.f.*")).where(F.col("score") >= limit)
             .groupBy("_row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("_added")))
    return (found.join(added, "_row", "left")
            .withColumn("spans", F.array_sort(F.concat("base", F.coalesce("_added", F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")))))
            .select(*keep, "base", "spans"))
