"""Survey analytics beyond the core reports: per-role, per-country and
per-language summaries, data-quality profiles, exact and approximate
quantiles of annual salary, and language co-use matrices.

All of them start from the distinct non-header lines of ``responses``
(header lines hold 'Country' and 'Salary'; copies of a landed line count
once).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.survey import (
    annual_salary,
    choice_list,
    id_number,
    is_answered,
    is_blank,
    parse_amount,
    strip_outer_space,
    usd_amount,
)
from tabulon.operators.aggregate import (
    amount_summary,
    count_by,
    stats_by,
    share,
    top_k,
    top_k_per_group,
)
from tabulon.operators.ranks import global_rank, values_at_ranks
from tabulon.schema import HEADER_COUNTRY_SALARY, MULTI_SELECT_COLUMNS, SINGLE_CHOICE_COLUMNS, SURVEY_COLUMNS
from tabulon.operators.lines import survey_lines
from tabulon.operators.sieve import repeated_keys, split_by_keys
from tabulon.plans.duckdb_sql import choices, round2, sql
from tabulon.session import cut_lineage
from tabulon.sources.tables import read_table

def not_na_country():
    """Country other than the exact text 'NA' (NULL is kept as its own group)."""
    return F.col("country").isNull() | (F.col("country") != "NA")

# Quantile levels reported by approx_salary_quantiles.
QUANTILE_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Relative rank accuracy of the quantile sketches (1 / error).
SKETCH_ACCURACY = 10000


def lines(responses: DataFrame, columns, where=None) -> DataFrame:
    return survey_lines(responses, columns, header=HEADER_COUNTRY_SALARY, where=where)


def _salary_lines(responses: DataFrame, extra=(), drop_na_country: bool = True) -> DataFrame:
    where = is_answered("salary")
    if drop_na_country:
        where = where & not_na_country()
    cols = ["country", "salary", "salary_type", *extra]
    return lines(responses, cols, where).withColumn("annual", annual_salary())


# ---------------------------------------------------------------- roles, languages


def salary_stats_by_role(responses: DataFrame) -> DataFrame:
    """Annual salary summary per job role; a line counts once per role it lists."""
    df = _salary_lines(responses, ["dev_type"], drop_na_country=False)
    roles = df.select(F.explode(choice_list("dev_type")).alias("role"), "annual")
    return stats_by(roles, "role")


def top_roles_per_country(responses: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` job roles listed on most lines of each country, ranked 1..k."""
    df = lines(responses, ["country", "dev_type"], not_na_country())
    counts = count_by(df.select("country", F.explode(choice_list("dev_type")).alias("role")), ["country", "role"], "lines")
    return top_k_per_group(counts, "country", k, [F.desc("lines"), F.asc("role")]).select(
        "country", "role", "lines", F.col("rank").cast("int")
    )


def language_counts(responses: DataFrame) -> DataFrame:
    """Lines listing each language worked with, and their share of the lines
    that list at least one language."""
    texts = count_by(lines(responses, ["language_worked_with"]), "language_worked_with", "n")
    df = texts.select("n", choice_list("language_worked_with").alias("langs"))
    listing = df.filter(F.size("langs") > 0).agg(F.sum("n")).scalar()
    counts = df.select("n", F.explode("langs").alias("language")).groupBy("language").agg(
        F.sum("n").alias("lines")
    )
    return counts.select("language", "lines", share(F.col("lines"), listing).alias("share"))


def top_languages_per_country(responses: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` languages worked with on most lines of each country, ranked 1..k."""
    df = lines(responses, ["country", "language_worked_with"], not_na_country())
    pairs = df.select("country", F.explode(choice_list("language_worked_with")).alias("language"))
    counts = count_by(pairs, ["country", "language"], "lines")
    return top_k_per_group(counts, "country", k, [F.desc("lines"), F.asc("language")]).select(
        "country", "language", "lines", F.col("rank").cast("int")
    )


def worked_vs_desired(responses: DataFrame) -> DataFrame:
    """Per language: lines working with it, wanting it next year, both, and
    retention = both / worked."""
    pairs = ["language_worked_with", "language_desire_next_year"]
    df = lines(responses, pairs).select(
        choice_list("language_worked_with").alias("w"), choice_list("language_desire_next_year").alias("d")
    )
    per = df.select("w", "d", F.explode(F.array_union("w", "d")).alias("language")).select(
        "language",
        F.array_contains("w", F.col("language")).cast("int").alias("in_w"),
        F.array_contains("d", F.col("language")).cast("int").alias("in_d"),
    )
    agg = per.groupBy("language").agg(
        F.sum("in_w").alias("worked"),
        F.sum("in_d").alias("desired"),
        F.sum(F.col("in_w") * F.col("in_d")).alias("both"),
    )
    return agg.withColumn("retention", share(F.col("both"), F.col("worked")))


def _unpivot(df: DataFrame, columns, name: str, value: str) -> DataFrame:
    """One row per line and column: name = column name, value = its text."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in columns])
    ).alias("_cell")
    return df.select(cells).select(f"_cell.{name}", f"_cell.{value}")


def multiselect_counts(responses: DataFrame) -> DataFrame:
    """Choice frequencies for every multi-select question at once."""
    df = lines(responses, MULTI_SELECT_COLUMNS)
    answers = _unpivot(df, MULTI_SELECT_COLUMNS, "question", "value")
    return count_by(answers.select("question", F.explode(choice_list("value")).alias("choice")), ["question", "choice"], "lines")


def answer_counts(responses: DataFrame) -> DataFrame:
    """Answer frequencies for every single-choice question, NULL and 'NA' included."""
    df = lines(responses, SINGLE_CHOICE_COLUMNS)
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = count_by(_unpivot(df, SINGLE_CHOICE_COLUMNS, "question", "answer"), ["question", "answer"], "lines")
    return counts.withColumn("share", share(F.col("lines"), total))


def non_answer_rates(responses: DataFrame) -> DataFrame:
    """Per survey column: lines, 'NA' lines, NULL lines, blank lines and the
    missing share.  One pass, one global aggregate of 3 x 40 counters."""
    df = lines(responses, SURVEY_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in SURVEY_COLUMNS:
        col = F.col(c)
        aggs += [
            F.count(F.when(col == "NA", 1)).alias(f"{c}__na"),
            F.count(F.when(col.isNull(), 1)).alias(f"{c}__null"),
            F.count(F.when(is_blank(col), 1)).alias(f"{c}__blank"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("question"),
                    F.col(f"{c}__na").alias("na_lines"),
                    F.col(f"{c}__null").alias("null_lines"),
                    F.col(f"{c}__blank").alias("blank_lines"),
                )
                for c in SURVEY_COLUMNS
            ]
        )
    ).alias("r")
    out = wide.select("lines", rows).select("r.question", "lines", "r.na_lines", "r.null_lines", "r.blank_lines")
    missing = F.col("na_lines") + F.col("null_lines") + F.col("blank_lines")
    return out.withColumn("missing_share", share(missing, F.col("lines")))


def country_employment_crosstab(responses: DataFrame) -> DataFrame:
    """Lines per (country, employment) pair, both as exact text with NULL kept."""
    return count_by(lines(responses, ["country", "employment"]), ["country", "employment"], "lines")


def choices_per_line(responses: DataFrame) -> DataFrame:
    """How many lines select 0, 1, 2, ... distinct job roles."""
    df = lines(responses, ["dev_type"]).select(F.size(choice_list("dev_type")).cast("int").alias("choices"))
    return count_by(df, "choices", "lines")


# ---------------------------------------------------------------- pay


def _usd_lines(responses: DataFrame, key: str, where=None) -> DataFrame:
    return lines(responses, [key, "converted_salary"], where).select(key, usd_amount().alias("usd"))


def usd_pay_by_experience(responses: DataFrame) -> DataFrame:
    """US-dollar yearly pay (count, min, max, rounded mean) per years of professional coding."""
    return amount_summary(_usd_lines(responses, "years_coding_prof"), "years_coding_prof")


def usd_pay_by_company_size(responses: DataFrame) -> DataFrame:
    """US-dollar yearly pay (count, min, max, rounded mean) per company size."""
    return amount_summary(_usd_lines(responses, "company_size"), "company_size")


def usd_pay_by_country(responses: DataFrame) -> DataFrame:
    """US-dollar yearly pay per country with the exact lower median
    (the ceil(num/2)-th smallest), found without gathering a country in one task."""
    usd = _usd_lines(responses, "country", not_na_country()).filter(F.col("usd").isNotNull())
    summary = amount_summary(usd, "country")
    med = values_at_ranks(usd, "country", "usd", {"median": lambda n: F.ceil(n / 2)}).select(
        F.col("country").alias("_c"), F.col("usd").alias("median")
    )
    return summary.join(med, summary["country"].eqNullSafe(med["_c"]), "left").select(
        "country", "num", "min", "max", "avg", "median"
    )


def currency_mix_by_country(responses: DataFrame) -> DataFrame:
    """Per country: salary lines, distinct currencies, the most used currency
    (ties by name) and its share."""
    where = not_na_country() & is_answered("salary") & F.col("currency").isNotNull() & (F.col("currency") != "NA")
    df = lines(responses, ["country", "currency", "salary"], where)
    per = count_by(df, ["country", "currency"], "n")
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("currency").alias("currency")))
    agg = per.groupBy("country").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("currencies"), top.alias("_top")
    )
    return agg.select(
        "country", "lines", "currencies", F.col("_top.currency").alias("top_currency"),
        share(-F.col("_top.neg"), F.col("lines")).alias("top_share"),
    )


def respondents_with_resubmissions(responses: DataFrame) -> DataFrame:
    """Respondents with two or more valid lines: lines, files, first and last
    arrival, and whether the salary text changed (NULL is a value).

    A respondent's lines are summed up by file first, so that no list of
    distinct files or salaries is kept."""
    where = F.col("survey_too_long").isNotNull() & id_number("respondent").isNotNull()
    df = lines(responses, ["respondent", "salary", "received_at", "survey_too_long"], where)
    df = df.withColumn("respondent_id", id_number("respondent"))
    _, df = split_by_keys(df, ["respondent_id"], repeated_keys(df, ["respondent_id"]))
    by_file = df.groupBy("respondent_id", "src_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count("salary").alias("given"), F.min("salary").alias("least"),
        F.max("salary").alias("most"), F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    g = by_file.groupBy("respondent_id").agg(
        F.sum("lines").alias("lines"), F.count("src_file").alias("files"),
        F.min("first").alias("first_received"), F.max("last").alias("last_received"), F.sum("given").alias("given"),
        (F.min("least") != F.max("most")).alias("differ"))
    changed = F.coalesce("differ", F.lit(False)) | ((F.col("given") > 0) & (F.col("given") < F.col("lines")))
    return g.filter(F.col("lines") >= 2).select(
        "respondent_id", "lines", "files", "first_received", "last_received", changed.alias("salary_changed"))


def salary_parse_failures(responses: DataFrame) -> DataFrame:
    """Per country, usable salary texts that are not decimal numbers (NULL
    included) and how many lines hold each."""
    df = lines(responses, ["country", "salary"], is_answered("salary"))
    return count_by(df.filter(parse_amount("salary").isNull()), ["country", "salary"], "lines")


def country_name_variants(responses: DataFrame) -> DataFrame:
    """Country texts that differ only in case or outer white space."""
    df = lines(responses, ["country"], F.col("country").isNotNull())
    per = count_by(df, "country", "lines").withColumn("norm", F.lower(strip_outer_space("country")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("norm"))
    return per.withColumn("_k", spellings).filter(F.col("_k") >= 2).select("norm", "country", "lines")


def salary_rank_by_country(responses: DataFrame, m: int = 30) -> DataFrame:
    """Countries with at least ``m`` parsable salaries ranked by mean annual
    salary (equal means share a rank)."""
    df = _salary_lines(responses)
    per = df.groupBy("country").agg(
        F.count("annual").alias("paid"), F.round(F.avg(F.col("annual").cast("double")), 2).alias("avg")
    ).filter(F.col("paid") >= m)
    # Means are added up in any order: both uses must see the same ones.
    per = cut_lineage(per)
    ranks = global_rank(per, [F.desc("avg")], ties=["avg"]).select(F.col("avg").alias("_a"), "rank")
    return per.join(ranks, per["avg"].eqNullSafe(ranks["_a"])).select(
        "country", "paid", "avg", F.col("rank").cast("int")
    )


def salary_deciles_by_country(responses: DataFrame) -> DataFrame:
    """Exact deciles: for d = 1..9 the ceil(d*n/10)-th smallest annual salary."""
    df = _salary_lines(responses).select("country", "annual")
    ranks = {d: (lambda n, d=d: F.ceil(F.lit(d) * n / 10)) for d in range(1, 10)}
    return values_at_ranks(df, "country", "annual", ranks).select(
        "country", F.col("label").cast("int").alias("decile"), F.col("annual").cast("double")
    )


def salary_by_currency(responses: DataFrame) -> DataFrame:
    """Annual salary summary per stated currency (exact text, NULL a group,
    'NA' excluded) over usable salary lines: lines, paid (parsable amounts),
    min, max, rounded mean and exact lower median.  Amounts within one
    currency are comparable, unlike the per-country means."""
    where = is_answered("salary") & (F.col("currency").isNull() | (F.col("currency") != "NA"))
    df = lines(responses, ["currency", "salary", "salary_type"], where).withColumn("annual", annual_salary())
    summary = df.groupBy("currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("annual").alias("paid"),
        F.min("annual").cast("double").alias("min"),
        F.max("annual").cast("double").alias("max"),
        F.round(F.avg(F.col("annual").cast("double")), 2).alias("avg"),
    )
    med = values_at_ranks(df.select("currency", "annual"), "currency", "annual", {"median": lambda n: F.ceil(n / 2)})
    med = med.select(F.col("currency").alias("_c"), F.col("annual").cast("double").alias("median"))
    return summary.join(med, summary["currency"].eqNullSafe(med["_c"]), "left").select(
        "currency", "lines", "paid", "min", "max", "avg", "median"
    )


def salary_histogram(responses: DataFrame) -> DataFrame:
    """Lines per country and power-of-ten bucket of annual salary.  A salary
    beyond the 32-bit range counts in the bucket ``Infinity``."""
    a = F.col("annual").cast("double")
    e = F.floor(F.log10(F.when((a >= 1) & (a < float("inf")), a))).cast("double")
    # Guard the logarithm against rounding at exact powers of ten.
    e = F.when(F.pow(F.lit(10.0), e) > a, e - 1).when(F.pow(F.lit(10.0), e + 1) <= a, e + 1).otherwise(e)
    bucket = F.when(a < 1, F.lit(0.0)).when(a == float("inf"), a).otherwise(F.pow(F.lit(10.0), e))
    df = _salary_lines(responses).filter(F.col("annual").isNotNull())
    return count_by(df.select("country", bucket.alias("bucket_low")), ["country", "bucket_low"], "lines")


def country_skew_report(responses: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest country keys with their share of all lines."""
    counts = count_by(lines(responses, ["country"]), "country", "lines")
    total = counts.agg(F.sum("lines")).scalar()
    return top_k(counts, n, [F.desc("lines"), F.asc_nulls_last("country")]).select(
        "country", "lines", share(F.col("lines"), total).alias("share")
    )


# ---------------------------------------------------------------- sketches


def median_salary_by_country(responses: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate median annual salary per country from a mergeable quantile
    sketch (rank error about paid / accuracy); small groups are exact."""
    df = _salary_lines(responses)
    return df.groupBy("country").agg(
        F.count("annual").alias("paid"),
        F.percentile_approx("annual", 0.5, accuracy).cast("double").alias("approx_median"),
    ).filter(F.col("paid") > 0)


def approx_salary_quantiles(responses: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Global quantiles of annual salary (all countries) from one sketch."""
    df = _salary_lines(responses, drop_na_country=False)
    qs = F.array(*[F.lit(q) for q in QUANTILE_LEVELS])
    one = df.agg(F.percentile_approx("annual", qs, accuracy).alias("v"))
    return one.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("double").alias("value")
    )


def approx_distinct_respondents(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct respondent texts per country from HyperLogLog++ sketches."""
    df = lines(responses, ["country", "respondent"], not_na_country())
    return df.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("respondent", rsd).cast("bigint").alias("approx_respondents"),
    )


def approx_language_counts(responses: DataFrame) -> DataFrame:
    """Lines naming each language, in one pass over the lines.

    The per-language counters are merged per task before the shuffle, so the
    memory used is one counter per language per task; the counts are exact,
    which is inside any error bound."""
    df = lines(responses, ["language_worked_with"])
    return count_by(df.select(F.explode(choice_list("language_worked_with", ("NA",))).alias("language")), "language", "est_lines")


# ---------------------------------------------------------------- co-use matrices


def language_cooccurrence_matrix(responses: DataFrame) -> DataFrame:
    """M^T M for the line-by-language 0/1 matrix M: lines listing both
    languages of an ordered pair; the diagonal counts lines per language.

    Lines with the same language set are counted together first, so the
    pairs are generated once per distinct set, weighted by its line count.
    """
    texts = count_by(lines(responses, ["language_worked_with"]), "language_worked_with", "n")
    df = texts.select("n", F.array_sort(choice_list("language_worked_with", ("NA",))).alias("s")).filter(
        F.size("s") > 0
    )
    sets = df.groupBy("s").agg(F.sum("n").alias("w"))
    pairs = sets.select(
        "w", F.explode(F.flatten(F.transform("s", lambda a: F.transform("s", lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("lang_a"), F.col("p.b").alias("lang_b")).agg(
        F.sum("w").cast("bigint").alias("lines")
    )


def role_language_matrix(responses: DataFrame) -> DataFrame:
    """R^T L for the line-by-role and line-by-language 0/1 matrices: lines
    per (role, language) listed together, computed per distinct answer pair."""
    texts = count_by(lines(responses, ["dev_type", "language_worked_with"]), ["dev_type", "language_worked_with"], "n")
    df = texts.select(
        "n",
        F.array_sort(choice_list("dev_type", ("NA", "0"))).alias("r"),
        F.array_sort(choice_list("language_worked_with", ("NA",))).alias("l"),
    ).filter((F.size("r") > 0) & (F.size("l") > 0))
    combos = df.groupBy("r", "l").agg(F.sum("n").alias("w"))
    pairs = combos.select(
        "w", F.explode(F.flatten(F.transform("r", lambda a: F.transform("l", lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("role"), F.col("p.b").alias("language")).agg(
        F.sum("w").cast("bigint").alias("lines")
    )


def language_rank(
    responses: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 2000, chunk: int = 20
) -> DataFrame:
    """Iterated importance (PageRank) over the language co-use graph.

    r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/W(a) + sum over dangling a of r(a)/N),
    with w(a, b) = lines listing both languages (a != b) and W(a) = sum_b w(a, b).

    The transition table is built once and saved; every step is one join on
    the source node and one grouped sum.  Dangling nodes (W = 0) pass their
    rank to a hub node (key NULL) that spreads it evenly in the next step, so
    no node-by-node product is ever formed; the fixed point is unchanged.
    Every node has a zero-weight self edge so it always receives the teleport
    share.  Steps run in chunks that are saved, and the loop stops when no
    rank moved more than ``tol`` in the last step; it is an error if
    ``max_iter`` steps do not get there.
    """
    co = cut_lineage(language_cooccurrence_matrix(responses))
    nodes = co.filter(F.col("lang_a") == F.col("lang_b")).select(F.col("lang_a").alias("node"))
    edges = co.filter(F.col("lang_a") != F.col("lang_b")).select(
        F.col("lang_a").alias("src"), F.col("lang_b").alias("dst"), F.col("lines").cast("double").alias("w")
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("language"), F.lit(0.0).alias("rank"))
    hub = F.lit(None).cast("string")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    moves = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    dangling = nodes.join(out_w, nodes["node"] == out_w["src"], "left_anti")
    to_hub = dangling.select(F.col("node").alias("src"), hub.alias("dst"), F.lit(1.0).alias("p"))
    from_hub = nodes.select(hub.alias("src"), F.col("node").alias("dst"), F.lit(1.0 / n).alias("p"))
    selfs = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    hub_self = nodes.limit(1).select(hub.alias("src"), hub.alias("dst"), F.lit(0.0).alias("p"))
    transition = cut_lineage(
        moves.unionByName(to_hub).unionByName(from_hub).unionByName(selfs).unionByName(hub_self)
    ).withColumnRenamed("src", "t_src")

    base = (1.0 - damping) / n
    def advance(r: DataFrame) -> DataFrame:
        mass = F.sum(F.col("p") * F.col("r"))
        return (
            transition.join(r, transition["t_src"].eqNullSafe(r["src"]))
            .groupBy(F.col("dst").alias("src"))
            .agg(mass.alias("_m"))
            .select(
                "src",
                F.when(F.col("src").isNull(), F.col("_m"))
                .otherwise(F.lit(base) + F.lit(damping) * F.col("_m"))
                .alias("r"),
            )
        )

    # Start near the answer: on an undirected graph the walk without
    # teleport settles in proportion to the node weights W(a).
    total_w = edges.agg(F.sum("w")).first()[0] or 0.0
    weights = nodes.join(out_w, nodes["node"] == out_w["src"], "left").select(
        F.col("node").alias("src"),
        (F.lit(base) + F.lit(damping) * F.coalesce(F.col("out"), F.lit(0.0)) / F.lit(total_w or 1.0)).alias("r"),
    )
    dangling_share = dangling.agg(F.count(F.lit(1)).cast("double").alias("c"))
    start = weights.unionByName(dangling_share.select(hub.alias("src"), (F.col("c") * F.lit(base)).alias("r")))
    r = cut_lineage(start)
    step = 0
    while step < max_iter:
        for _ in range(chunk - 1):
            r = advance(r)
        prev = r.select(F.col("src").alias("_s"), F.col("r").alias("_old"))
        r = advance(r)
        step += chunk
        # The last two iterates are saved together, so the convergence test
        # reads the saved copy instead of recomputing the chunk.
        both = cut_lineage(r.join(prev, r["src"].eqNullSafe(prev["_s"]), "left").select("src", "r", "_old"))
        moved = both.filter(F.col("src").isNotNull()).agg(F.max(F.abs(F.col("r") - F.col("_old")))).first()[0]
        r = both.select("src", "r")
        if moved is not None and moved <= tol:
            break
    else:
        raise RuntimeError(f"the ranks did not settle in {max_iter} steps")
    return r.filter(F.col("src").isNotNull()).select(F.col("src").alias("language"), F.col("r").alias("rank"))


# ---------------------------------------------------------------- jobs over a tables folder


def salary_stats_by_role_job(spark: SparkSession, tables: str) -> DataFrame:
    return salary_stats_by_role(read_table(spark, tables, "responses"))


def top_roles_per_country_job(spark: SparkSession, tables: str) -> DataFrame:
    return top_roles_per_country(read_table(spark, tables, "responses"))


def language_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return language_counts(read_table(spark, tables, "responses"))


def top_languages_per_country_job(spark: SparkSession, tables: str) -> DataFrame:
    return top_languages_per_country(read_table(spark, tables, "responses"))


def worked_vs_desired_job(spark: SparkSession, tables: str) -> DataFrame:
    return worked_vs_desired(read_table(spark, tables, "responses"))


def multiselect_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return multiselect_counts(read_table(spark, tables, "responses"))


def answer_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return answer_counts(read_table(spark, tables, "responses"))


def non_answer_rates_job(spark: SparkSession, tables: str) -> DataFrame:
    return non_answer_rates(read_table(spark, tables, "responses"))


def country_employment_crosstab_job(spark: SparkSession, tables: str) -> DataFrame:
    return country_employment_crosstab(read_table(spark, tables, "responses"))


def choices_per_line_job(spark: SparkSession, tables: str) -> DataFrame:
    return choices_per_line(read_table(spark, tables, "responses"))


def usd_pay_by_experience_job(spark: SparkSession, tables: str) -> DataFrame:
    return usd_pay_by_experience(read_table(spark, tables, "responses"))


def usd_pay_by_company_size_job(spark: SparkSession, tables: str) -> DataFrame:
    return usd_pay_by_company_size(read_table(spark, tables, "responses"))


def usd_pay_by_country_job(spark: SparkSession, tables: str) -> DataFrame:
    return usd_pay_by_country(read_table(spark, tables, "responses"))


def currency_mix_by_country_job(spark: SparkSession, tables: str) -> DataFrame:
    return currency_mix_by_country(read_table(spark, tables, "responses"))


def respondents_with_resubmissions_job(spark: SparkSession, tables: str) -> DataFrame:
    return respondents_with_resubmissions(read_table(spark, tables, "responses"))


def salary_parse_failures_job(spark: SparkSession, tables: str) -> DataFrame:
    return salary_parse_failures(read_table(spark, tables, "responses"))


def country_name_variants_job(spark: SparkSession, tables: str) -> DataFrame:
    return country_name_variants(read_table(spark, tables, "responses"))


def salary_rank_by_country_job(spark: SparkSession, tables: str) -> DataFrame:
    return salary_rank_by_country(read_table(spark, tables, "responses"))


def salary_deciles_by_country_job(spark: SparkSession, tables: str) -> DataFrame:
    return salary_deciles_by_country(read_table(spark, tables, "responses"))


def salary_histogram_job(spark: SparkSession, tables: str) -> DataFrame:
    return salary_histogram(read_table(spark, tables, "responses"))


def country_skew_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return country_skew_report(read_table(spark, tables, "responses"))


def median_salary_by_country_job(spark: SparkSession, tables: str) -> DataFrame:
    return median_salary_by_country(read_table(spark, tables, "responses"))


def approx_salary_quantiles_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_salary_quantiles(read_table(spark, tables, "responses"))


def approx_distinct_respondents_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct_respondents(read_table(spark, tables, "responses"))


def approx_language_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_language_counts(read_table(spark, tables, "responses"))


def language_cooccurrence_matrix_job(spark: SparkSession, tables: str) -> DataFrame:
    return language_cooccurrence_matrix(read_table(spark, tables, "responses"))


def role_language_matrix_job(spark: SparkSession, tables: str) -> DataFrame:
    return role_language_matrix(read_table(spark, tables, "responses"))


def salary_by_currency_job(spark: SparkSession, tables: str) -> DataFrame:
    return salary_by_currency(read_table(spark, tables, "responses"))


def language_rank_job(spark: SparkSession, tables: str) -> DataFrame:
    return language_rank(read_table(spark, tables, "responses"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _lines_sql(cols: str, where: str = "") -> str:
    extra = f" AND {where}" if where else ""
    return f"SELECT DISTINCT src_file, src_line, {cols} FROM responses WHERE __H_CS__{extra}"


_SAL = _lines_sql("country, dev_type, salary, salary_type", "__USABLE__")

SALARY_STATS_BY_ROLE_SQL = sql(f"""
WITH l AS ({_SAL}),
a AS (SELECT dev_type, __ANNUAL__ AS annual FROM l),
r AS (SELECT unnest({choices('dev_type')}) AS role, annual FROM a)
SELECT role, count(*) AS num, CAST(min(annual) AS DOUBLE) AS min, CAST(max(annual) AS DOUBLE) AS max,
       {round2('avg(CAST(annual AS DOUBLE))')} AS avg
FROM r GROUP BY role
""")


def _top_per_country_sql(col: str, name: str, k: int, none) -> str:
    return sql(f"""
WITH l AS ({_lines_sql(f'country, {col}', '__NOT_NA_COUNTRY__')}),
p AS (SELECT country, unnest({choices(col, none)}) AS {name} FROM l),
c AS (SELECT country, {name}, count(*) AS lines FROM p GROUP BY country, {name})
SELECT country, {name}, lines, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY lines DESC, {name}) AS rank FROM c
) WHERE rank <= {k}
""")


TOP_ROLES_PER_COUNTRY_SQL = _top_per_country_sql("dev_type", "role", 5, ("NA", "0"))
TOP_LANGUAGES_PER_COUNTRY_SQL = _top_per_country_sql("language_worked_with", "language", 3, ("NA", "0"))

LANGUAGE_COUNTS_SQL = sql(f"""
WITH l AS ({_lines_sql('language_worked_with')}),
s AS (SELECT {choices('language_worked_with')} AS langs FROM l)
SELECT language, count(*) AS lines,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM s WHERE len(langs) > 0) AS share
FROM (SELECT unnest(langs) AS language FROM s) GROUP BY language
""")

WORKED_VS_DESIRED_SQL = sql(f"""
WITH l AS ({_lines_sql('language_worked_with, language_desire_next_year')}),
s AS (SELECT {choices('language_worked_with')} AS w, {choices('language_desire_next_year')} AS d FROM l),
x AS (SELECT w, d, unnest(list_distinct(list_concat(w, d))) AS language FROM s),
g AS (
  SELECT language,
         CAST(sum(CASE WHEN list_contains(w, language) THEN 1 ELSE 0 END) AS BIGINT) AS worked,
         CAST(sum(CASE WHEN list_contains(d, language) THEN 1 ELSE 0 END) AS BIGINT) AS desired,
         CAST(sum(CASE WHEN list_contains(w, language) AND list_contains(d, language) THEN 1 ELSE 0 END) AS BIGINT) AS "both"
  FROM x GROUP BY language
)
SELECT *, CASE WHEN worked = 0 THEN NULL ELSE CAST("both" AS DOUBLE) / worked END AS retention FROM g
""")

MULTISELECT_COUNTS_SQL = sql(
    f"WITH l AS ({_lines_sql(', '.join(MULTI_SELECT_COLUMNS))}), u AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS question, unnest({choices(c)}) AS choice FROM l" for c in MULTI_SELECT_COLUMNS)
    + ") SELECT question, choice, count(*) AS lines FROM u GROUP BY question, choice"
)

ANSWER_COUNTS_SQL = sql(
    f"WITH l AS ({_lines_sql(', '.join(SINGLE_CHOICE_COLUMNS))}), u AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS question, {c} AS answer FROM l" for c in SINGLE_CHOICE_COLUMNS)
    + ") SELECT question, answer, count(*) AS lines, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM l) AS share"
    + " FROM u GROUP BY question, answer"
)

NON_ANSWER_RATES_SQL = sql(
    f"WITH l AS ({_lines_sql(', '.join(c for c in SURVEY_COLUMNS if c not in ('country', 'salary')) + ', country, salary')}), u AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS question, count(*) AS lines, count(*) FILTER (WHERE {c} = 'NA') AS na_lines, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_lines, "
        f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS blank_lines FROM l"
        for c in SURVEY_COLUMNS
    )
    + ") SELECT *, CAST(na_lines + null_lines + blank_lines AS DOUBLE) / lines AS missing_share FROM u"
)

COUNTRY_EMPLOYMENT_CROSSTAB_SQL = sql(f"""
SELECT country, employment, count(*) AS lines FROM ({_lines_sql('country, employment')}) GROUP BY country, employment
""")

CHOICES_PER_LINE_SQL = sql(f"""
SELECT CAST(len({choices('dev_type')}) AS INTEGER) AS choices, count(*) AS lines
FROM ({_lines_sql('dev_type')}) GROUP BY 1
""")


def _usd_summary_sql(key: str, where: str = "") -> str:
    return sql(f"""
WITH u AS (SELECT {key}, __USD__ AS usd FROM ({_lines_sql(f'{key}, converted_salary', where)}))
SELECT {key}, count(*) AS num, min(usd) AS min, max(usd) AS max, {round2('avg(CAST(usd AS DOUBLE))')} AS avg
FROM u WHERE usd IS NOT NULL GROUP BY {key}
""")


USD_PAY_BY_EXPERIENCE_SQL = _usd_summary_sql("years_coding_prof")
USD_PAY_BY_COMPANY_SIZE_SQL = _usd_summary_sql("company_size")

USD_PAY_BY_COUNTRY_SQL = sql(f"""
WITH u AS (SELECT country, __USD__ AS usd FROM ({_lines_sql('country, converted_salary', '__NOT_NA_COUNTRY__')})),
r AS (
  SELECT country, usd, row_number() OVER (PARTITION BY country ORDER BY usd) AS rn,
         count(*) OVER (PARTITION BY country) AS n
  FROM u WHERE usd IS NOT NULL
)
SELECT country, count(*) AS num, min(usd) AS min, max(usd) AS max, {round2('avg(CAST(usd AS DOUBLE))')} AS avg,
       max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN usd END) AS median
FROM r GROUP BY country
""")

CURRENCY_MIX_BY_COUNTRY_SQL = sql(f"""
WITH l AS ({_lines_sql('country, currency', "__NOT_NA_COUNTRY__ AND __USABLE__ AND currency IS NOT NULL AND currency <> 'NA'")}),
c AS (SELECT country, currency, count(*) AS n FROM l GROUP BY country, currency),
r AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, currency) AS rn,
         sum(n) OVER (PARTITION BY country) AS lines, count(*) OVER (PARTITION BY country) AS currencies
  FROM c
)
SELECT country, CAST(lines AS BIGINT) AS lines, currencies, currency AS top_currency, CAST(n AS DOUBLE) / lines AS top_share
FROM r WHERE rn = 1
""")

RESPONDENTS_WITH_RESUBMISSIONS_SQL = sql(f"""
WITH l AS ({_lines_sql('respondent, salary, received_at', 'survey_too_long IS NOT NULL AND __ID_OK__')})
SELECT CAST(respondent AS BIGINT) AS respondent_id, count(*) AS lines, count(DISTINCT src_file) AS files,
       min(received_at) AS first_received, max(received_at) AS last_received,
       (count(DISTINCT salary) + max(CASE WHEN salary IS NULL THEN 1 ELSE 0 END)) > 1 AS salary_changed
FROM l GROUP BY 1 HAVING count(*) >= 2
""")

SALARY_PARSE_FAILURES_SQL = sql(f"""
SELECT country, salary, count(*) AS lines FROM ({_lines_sql('country, salary', '__USABLE__')})
WHERE (__AMOUNT__) IS NULL GROUP BY country, salary
""")

COUNTRY_NAME_VARIANTS_SQL = sql(f"""
WITH c AS (
  SELECT country, count(*) AS lines, lower(trim(country)) AS norm
  FROM ({_lines_sql('country', 'country IS NOT NULL')}) GROUP BY country
)
SELECT norm, country, lines FROM c WHERE norm IN (SELECT norm FROM c GROUP BY norm HAVING count(*) >= 2)
""")

_ANNUAL_BY_COUNTRY = f"""
a AS (SELECT country, __ANNUAL__ AS annual FROM ({_lines_sql('country, salary, salary_type', '__USABLE__ AND __NOT_NA_COUNTRY__')}))"""

SALARY_RANK_BY_COUNTRY_SQL = sql(f"""
WITH {_ANNUAL_BY_COUNTRY},
p AS (
  SELECT country, count(annual) AS paid, {round2('avg(CAST(annual AS DOUBLE))')} AS avg
  FROM a GROUP BY country HAVING count(annual) >= 30
)
SELECT country, paid, avg, CAST(rank() OVER (ORDER BY avg DESC) AS INTEGER) AS rank FROM p
""")

SALARY_DECILES_BY_COUNTRY_SQL = sql(f"""
WITH {_ANNUAL_BY_COUNTRY},
r AS (
  SELECT country, annual, row_number() OVER (PARTITION BY country ORDER BY annual) AS rn,
         count(*) OVER (PARTITION BY country) AS n
  FROM a WHERE annual IS NOT NULL
),
d AS (SELECT unnest(range(1, 10)) AS decile)
SELECT country, CAST(decile AS INTEGER) AS decile, CAST(annual AS DOUBLE) AS annual
FROM r JOIN d ON rn = CAST(ceil(decile * n / 10.0) AS BIGINT)
""")

SALARY_HISTOGRAM_SQL = sql(f"""
WITH {_ANNUAL_BY_COUNTRY}
SELECT country, CASE WHEN annual < 1 THEN 0.0 ELSE pow(10, floor(log10(CAST(annual AS DOUBLE)))) END AS bucket_low,
       count(*) AS lines
FROM a WHERE annual IS NOT NULL GROUP BY 1, 2
""")

COUNTRY_SKEW_REPORT_SQL = sql(f"""
WITH c AS (SELECT country, count(*) AS lines FROM ({_lines_sql('country')}) GROUP BY country)
SELECT country, lines, lines / (SELECT CAST(sum(lines) AS DOUBLE) FROM c) AS share
FROM c ORDER BY lines DESC, country ASC NULLS LAST LIMIT 10
""")

LANGUAGE_COOCCURRENCE_MATRIX_SQL = sql(f"""
WITH s AS (
  SELECT src_file, src_line, unnest({choices('language_worked_with', ('NA',))}) AS lang
  FROM ({_lines_sql('language_worked_with')})
)
SELECT a.lang AS lang_a, b.lang AS lang_b, count(*) AS lines
FROM s a JOIN s b USING (src_file, src_line) GROUP BY 1, 2
""")

ROLE_LANGUAGE_MATRIX_SQL = sql(f"""
WITH l AS ({_lines_sql('dev_type, language_worked_with')}),
r AS (SELECT src_file, src_line, unnest({choices('dev_type', ('NA', '0'))}) AS role FROM l),
g AS (SELECT src_file, src_line, unnest({choices('language_worked_with', ('NA',))}) AS language FROM l)
SELECT role, language, count(*) AS lines FROM r JOIN g USING (src_file, src_line) GROUP BY 1, 2
""")

SALARY_BY_CURRENCY_SQL = sql(f"""
WITH a AS (
  SELECT currency, __ANNUAL__ AS annual
  FROM ({_lines_sql('currency, salary, salary_type', "__USABLE__ AND (currency IS NULL OR currency <> 'NA')")})
),
r AS (
  SELECT currency, annual, row_number() OVER (PARTITION BY currency ORDER BY annual) AS rn,
         count(annual) OVER (PARTITION BY currency) AS n
  FROM a WHERE annual IS NOT NULL
),
m AS (SELECT currency, CAST(max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN annual END) AS DOUBLE) AS median
      FROM r GROUP BY currency)
SELECT currency, count(*) AS lines, count(annual) AS paid, CAST(min(annual) AS DOUBLE) AS min,
       CAST(max(annual) AS DOUBLE) AS max, {round2('avg(CAST(annual AS DOUBLE))')} AS avg,
       (SELECT median FROM m WHERE m.currency IS NOT DISTINCT FROM a.currency) AS median
FROM a GROUP BY currency
""")

APPROX_LANGUAGE_COUNTS_SQL = sql(f"""
SELECT language, count(*) AS est_lines FROM (
  SELECT unnest({choices('language_worked_with', ('NA',))}) AS language FROM ({_lines_sql('language_worked_with')})
) GROUP BY language
""")
