"""Extraction jobs over a table of landed payloads.

Each job turns one kind of landed response into rows of a board's feed.
RSS, JSON and listing pages are parsed in the JVM (``from_xml``, variant
JSON, regex); HTML pages are parsed in Python, a few at a time, which only
selects elements and returns their raw text.  Defaults, casts, the IT
gate and keep-first run afterwards as ordinary column expressions.

Landed payloads repeat (a copy has the same ``seq`` and body).  Copies yield
identical rows, and every job ends with keep-first per link ordered by
``(seq, pos)``, so the copies collapse there without shuffling the large
bodies themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hirelens.functions import html as H
from hirelens.functions.classify import OTHER, Rule, label_of, match_text
from hirelens.functions.text import strip
from hirelens.operators.dedup import keep_first
from hirelens.operators.layout import spread
from hirelens.session import ship_package

NOT_SPECIFIED = "Not specified"

# Site origins prepended to relative links, per board.
CARD_ORIGIN = "https://dev-career.example"
ANCHOR_ORIGIN = "https://www.board-seek.example"
PORTAL_ORIGIN = "https://job-portal.example"

# Salary markers for aggregator text segments (matched case-insensitively).
SALARY_MARKERS = ("₽", "от", "до")

RSS_SCHEMA = "channel STRUCT<item: ARRAY<STRUCT<title: STRING, link: STRING>>>"


def _of_kind(payloads: DataFrame, *, source: str | None = None, kind: str | None = None) -> DataFrame:
    df = payloads
    if source is not None:
        df = df.filter(F.col("source") == source)
    if kind is not None:
        df = df.filter(F.col("kind") == kind)
    return df


def _text_or(c: Column, default: str) -> Column:
    return F.coalesce(c, F.lit(default))


# ---------------------------------------------------------------- RSS


def rss_items(payloads: DataFrame) -> DataFrame:
    """One row per RSS item: (seq, pos, raw_title, raw_link); bad XML gives no rows."""
    df = _of_kind(payloads, source="rss").select(
        "seq", F.from_xml(F.col("body"), RSS_SCHEMA, {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}).alias("x")
    )
    return df.select("seq", F.posexplode(F.col("x.channel.item")).alias("pos", "it")).select(
        "seq", F.col("pos").cast("int"), F.col("it.title").alias("raw_title"), F.col("it.link").alias("raw_link")
    )


def extract_rss(payloads: DataFrame) -> DataFrame:
    """The remote board's feed: company split from the item title at its first colon."""
    items = rss_items(payloads)
    t = F.coalesce(F.col("raw_title"), F.lit(""))
    has_colon = F.instr(t, ":") > 0
    parts = F.split(t, ":", 2)
    company = F.when(has_colon, strip(F.get(parts, 0))).otherwise(F.lit(NOT_SPECIFIED))
    title = F.when(has_colon, strip(F.get(parts, 1))).otherwise(strip(t))
    rows = items.select(
        "seq", "pos", company.alias("company"), title.alias("title"), F.lit("Remote").alias("location"),
        F.lit(NOT_SPECIFIED).alias("salary"), F.coalesce(F.col("raw_link"), F.lit("")).alias("link"),
    )
    return keep_first(rows, ["link"], ["seq", "pos"])


# ---------------------------------------------------------------- JSON array


def _field(e: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(e, path, typ)


def _absent(e: Column, path: str) -> Column:
    return F.try_variant_get(e, path, "variant").isNull()


def _keyed(e: Column, path: str, typ: str, default) -> Column:
    """Field value; the default only when the key is absent (an explicit null stays null)."""
    return F.when(_absent(e, path), F.lit(default).cast(typ)).otherwise(_field(e, path, typ))


def json_elements(payloads: DataFrame) -> DataFrame:
    """Array elements of JSON payloads after the leading notice: (seq, pos, e)."""
    v = F.try_parse_json(F.col("body"))
    arr = F.try_variant_get(v, "$", "array<variant>")
    df = _of_kind(payloads, source="json").select("seq", F.posexplode(arr).alias("pos", "e"))
    return df.filter(F.col("pos") > 0).withColumn("pos", F.col("pos").cast("int"))


def extract_json(payloads: DataFrame) -> DataFrame:
    e = F.col("e")
    tags = F.try_variant_get(e, "$.tags", "array<string>")
    rows = json_elements(payloads).select(
        "seq", "pos",
        _keyed(e, "$.company", "string", NOT_SPECIFIED).alias("company"),
        _keyed(e, "$.position", "string", NOT_SPECIFIED).alias("title"),
        _keyed(e, "$.location", "string", "Remote").alias("location"),
        _keyed(e, "$.salary_min", "double", 0.0).alias("salary_min"),
        _keyed(e, "$.salary_max", "double", 0.0).alias("salary_max"),
        F.coalesce(F.array_join(tags, ", "), F.lit("")).alias("skills"),
        _keyed(e, "$.url", "string", "").alias("link"),
    ).filter(F.col("title").isNotNull())
    return keep_first(rows, ["link"], ["seq", "pos"])


# ---------------------------------------------------------------- nested JSON


def gov_vacancies(payloads: DataFrame) -> DataFrame:
    v = F.try_parse_json(F.col("body"))
    arr = F.try_variant_get(v, "$.results.vacancies", "array<variant>")
    df = _of_kind(payloads, source="gov").select("seq", F.posexplode(arr).alias("pos", "e"))
    return df.select("seq", F.col("pos").cast("int"), F.try_variant_get(F.col("e"), "$.vacancy", "variant").alias("v"))


def extract_gov(payloads: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The public service's feed, flattened, IT postings only."""
    v = F.col("v")

    def text(path: str, default: str = NOT_SPECIFIED) -> Column:
        return _text_or(_field(v, path, "string"), default)

    rows = gov_vacancies(payloads).select(
        "seq", "pos",
        text("$['job-name']").alias("title"),
        text("$.company.name").alias("company"),
        _keyed(v, "$.salary_min", "double", 0.0).alias("salary_min"),
        _keyed(v, "$.salary_max", "double", 0.0).alias("salary_max"),
        text("$.region.name").alias("region"),
        text("$.requirement.qualification").alias("skills_req"),
        text("$.vac_url", "No link").alias("link"),
    )
    rows = rows.withColumn("_mt", match_text(F.col("title"), F.col("skills_req")))
    rows = rows.filter(label_of(F.col("_mt"), rules) != OTHER).drop("_mt")
    return keep_first(rows, ["link"], ["seq", "pos"])


# ---------------------------------------------------------------- listing pages


def listing_links(payloads: DataFrame, origin: str = PORTAL_ORIGIN) -> DataFrame:
    """Detail URLs found in portal search pages, distinct per page in first-seen order."""
    ids = F.array_distinct(F.regexp_extract_all(F.col("body"), F.lit(r"/vacancy/([0-9]+)/"), 1))
    df = _of_kind(payloads, kind="listing").select("seq", F.posexplode(ids).alias("pos", "id"))
    return df.select(F.concat(F.lit(f"{origin}/vacancy/"), F.col("id"), F.lit("/")).alias("url"), "seq", F.col("pos").cast("int"))


# ---------------------------------------------------------------- HTML pages (Python side)

# Pages that a Python worker holds as text and rows at a time.
PAGES_AT_ONCE = 64


def _parsed(pages: DataFrame, parse: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], fields: str) -> DataFrame:
    """The rows that ``parse`` finds in ``pages``.

    Pages come in batches of thousands, so each batch is handed on in slices,
    and memory follows neither the batch nor the rows that it gives.
    """
    ship_package(pages.sparkSession)
    schema = to_arrow_schema(T.StructType.fromDDL(fields))
    size = PAGES_AT_ONCE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few = (batch.slice(start, size).to_pandas() for batch in batches for start in range(0, batch.num_rows, size))
        for rows in parse(few):
            yield pa.RecordBatch.from_pandas(rows, schema=schema, preserve_index=False)

    return spread(pages).mapInArrow(run, fields)


CARD_FIELDS = "seq long, pos int, date string, company string, title string, salary string, skills string, meta_info string, link string"


def _cards(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in pages:
        out = []
        for seq, body in zip(batch["seq"], batch["body"]):
            root = H.parse(body)
            for pos, card in enumerate(root.find_all("div", "vacancy-card")):
                box = card.find("div", "vacancy-card__title")
                a = box.find("a") if box else None
                title = a.text() if a else NOT_SPECIFIED
                link = CARD_ORIGIN + a.attrs["href"] if a is not None and "href" in a.attrs else "No link"
                cbox = card.find("div", "vacancy-card__company-title")
                ca = cbox.find("a") if cbox else None
                sal = card.find("div", "basic-salary")
                t = card.find("time", "basic-date")
                meta = card.find("div", "vacancy-card__meta")
                if meta is not None:
                    items = meta.find_all("span", "preserve-line") or meta.find_all("a")
                    meta_info = " | ".join(x for x in (i.text() for i in items) if x.strip()) or NOT_SPECIFIED
                else:
                    meta_info = NOT_SPECIFIED
                sk = card.find("div", "vacancy-card__skills")
                skills = ", ".join(x for x in (i.text() for i in sk.find_all("span", "preserve-line")) if x.strip()) if sk else ""
                out.append((
                    seq, pos, t.attrs.get("datetime", NOT_SPECIFIED) if t is not None else NOT_SPECIFIED,
                    ca.text() if ca else NOT_SPECIFIED, title, sal.text() if sal else NOT_SPECIFIED,
                    skills, meta_info, link,
                ))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in CARD_FIELDS.split(", ")])


def extract_cards(payloads: DataFrame) -> DataFrame:
    """The career site's feed: one row per vacancy card."""
    rows = _parsed(_of_kind(payloads, kind="cards").select("seq", "body"), _cards, CARD_FIELDS)
    return keep_first(rows, ["link"], ["seq", "pos"])


ANCHOR_FIELDS = "seq long, pos int, title string, href string, segments array<string>"


def _anchors(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in pages:
        out = []
        for seq, body in zip(batch["seq"], batch["body"]):
            root = H.parse(body)
            pos = -1
            for a in root.find_all("a", attr=("href", None)):
                if "/vakansii/" not in a.attrs["href"]:
                    continue
                title = "".join(a.texts()).strip()
                if not title:
                    continue
                pos += 1
                div = a.ancestor("div")
                if div is None:
                    continue
                segs = [s.strip() for node in div.texts() for s in node.split("|")]
                out.append((seq, pos, title, a.attrs["href"], segs))
        yield pd.DataFrame(out, columns=["seq", "pos", "title", "href", "segments"])


def _fold_segments(title: Column, segments: Column) -> Column:
    """Salary and company guessed from text segments, read left to right."""
    init = F.struct(F.lit(NOT_SPECIFIED).alias("salary"), F.lit(NOT_SPECIFIED).alias("company"))

    def step(acc: Column, seg: Column) -> Column:
        low = F.lower(seg)
        is_salary = F.lit(False)
        for m in SALARY_MARKERS:
            is_salary = is_salary | (F.instr(low, m.lower()) > 0)
        is_company = (F.length(seg) > 3) & (F.instr(title, seg) == 0) & (F.instr(acc["salary"], seg) == 0)
        return F.when(is_salary, F.struct(seg.alias("salary"), acc["company"].alias("company"))).when(
            is_company, F.struct(acc["salary"].alias("salary"), seg.alias("company"))
        ).otherwise(acc)

    return F.aggregate(segments, init, step)


def extract_anchors(payloads: DataFrame) -> DataFrame:
    """The aggregator's feed: one row per posting anchor."""
    raw = _parsed(_of_kind(payloads, kind="anchors").select("seq", "body"), _anchors, ANCHOR_FIELDS)
    guess = _fold_segments(F.col("title"), F.col("segments"))
    rows = raw.select(
        "seq", "pos", "title", guess["company"].alias("company"), guess["salary"].alias("salary"),
        F.lit("Russia").alias("region"), F.concat(F.lit(ANCHOR_ORIGIN), F.col("href")).alias("link"),
    )
    return keep_first(rows, ["link"], ["seq", "pos"])


DETAIL_FIELDS = (
    "seq long, fetched string, link string, title string, description string, skills string, company string, region string, "
    "salary_text string, min_raw string, max_raw string"
)


def _detail(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in pages:
        out = []
        for seq, fetched, url, body in zip(batch["seq"], batch["fetched"], batch["url"], batch["body"]):
            root = H.parse(body)
            t = H.first_of(root, [("h1", "vacancy-card__title", None), (None, "vacancy-card__title", None)])
            title = t.text() if t is not None else ""
            if not title.strip():
                continue
            d = H.first_of(root, [(None, None, ("itemprop", "description")), (None, "vacancy-card__description", None)])
            skills = ", ".join(i.text() for i in root.find_all(None, "vacancy-card__skills-item"))
            c = H.first_of(root, [(None, None, ("itemprop", "legalName")), (None, "vacancy-company-stats__name", None)])
            r = H.first_of(root, [(None, "vacancy-requirements__city", None), (None, "vacancy-card__location", None)])
            s = root.find(None, "vacancy-card__salary")
            base = root.find("span", attr=("itemprop", "baseSalary"))
            lo = base.find("meta", attr=("itemprop", "minValue")) if base is not None else None
            hi = base.find("meta", attr=("itemprop", "maxValue")) if base is not None else None
            out.append((
                seq, fetched, url, title, d.text(" ") if d is not None else "", skills,
                c.text() if c is not None else None, r.text() if r is not None else None,
                s.text(" ").replace("\u00a0", " ") if s is not None else None,
                lo.attrs.get("content") if lo is not None else None,
                hi.attrs.get("content") if hi is not None else None,
            ))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in DETAIL_FIELDS.split(", ")])


def _whole_bound(c: Column) -> Column:
    """A microdata amount truncated toward zero; absent or junk gives 0."""
    s = F.trim(c)
    num = F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), s.try_cast("double"))
    return F.coalesce(F.when(num.isNotNull(), F.when(num < 0, F.ceil(num)).otherwise(F.floor(num)).cast("double")), F.lit(0.0))


def detail_rows(payloads: DataFrame, rules: Sequence[Rule] | None) -> DataFrame:
    """Detail-feed rows, with ``fetched_at``, for every detail page that passes the IT gate, before keep-first.

    Without rules there is no gate.
    """
    # The fetch time crosses to Python and back as whole microseconds, free of time zones.
    fetched = F.unix_micros("fetched_at").cast("string").alias("fetched")
    raw = _parsed(_of_kind(payloads, kind="detail").select("seq", fetched, "url", "body"), _detail, DETAIL_FIELDS)
    has_skills = F.length(F.col("skills")) > 0
    gate_text = F.when(has_skills, F.col("skills")).otherwise(F.substring(F.col("description"), 1, 800))
    rows = raw
    if rules is not None:
        rows = raw.withColumn("_mt", match_text(F.col("title"), gate_text))
        rows = rows.filter(label_of(F.col("_mt"), rules) != OTHER)
    return rows.select(
        "seq", "title", _text_or(F.col("company"), NOT_SPECIFIED).alias("company"),
        _whole_bound(F.col("min_raw")).alias("salary_min"), _whole_bound(F.col("max_raw")).alias("salary_max"),
        _text_or(F.col("region"), "Russia").alias("region"),
        F.when(has_skills, F.col("skills")).otherwise(F.substring(F.col("description"), 1, 500)).alias("skills_req"),
        "link", _text_or(F.col("salary_text"), NOT_SPECIFIED).alias("salary_text"),
        F.timestamp_micros(F.col("fetched").cast("long")).alias("fetched_at"),
    )


def extract_detail(payloads: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return keep_first(detail_rows(payloads, rules), ["link"], ["seq"])


def extract_feeds(payloads: DataFrame, rules: Sequence[Rule]) -> dict[str, DataFrame]:
    """Every board's feed rows, each with the (seq, pos) it comes from."""
    return {
        "rss": extract_rss(payloads),
        "json": extract_json(payloads),
        "gov": extract_gov(payloads, rules),
        "detail": extract_detail(payloads, rules).withColumn("pos", F.lit(0)),
        "card": extract_cards(payloads),
        "anchor": extract_anchors(payloads),
    }


def unparsable(payloads: DataFrame) -> DataFrame:
    """Per source and kind, landed payloads whose body the extractor cannot read."""
    v = F.try_parse_json(F.col("body"))
    xml = F.from_xml(F.col("body"), f"{RSS_SCHEMA}, _corrupt_record STRING", {"mode": "PERMISSIVE"})
    xml_ok = xml.isNotNull() & xml["_corrupt_record"].isNull()
    ok = (
        F.when(F.col("kind") == "rss", xml_ok & F.col("body").contains("<rss"))
        .when(F.col("kind") == "json", F.try_variant_get(v, "$", "array<variant>").isNotNull())
        .when(F.col("kind") == "gov", F.try_variant_get(v, "$.results.vacancies", "array<variant>").isNotNull())
        .otherwise(F.length(F.col("body")) > 0)
    )
    dedup = payloads.select("seq", "source", "kind", ok.alias("ok")).dropDuplicates(["seq"])
    return dedup.groupBy("source", "kind").agg(F.count_if(~F.col("ok")).alias("unparsable"), F.count(F.lit(1)).alias("payloads"))
