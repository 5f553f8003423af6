"""Mining the cleaned review text: keyword tags, aspects, complaints and top words.

All per-category counts of one result come from a single aggregation whose
columns are conditional counts, so the text is scanned once however many
categories a lexicon has.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemeter.functions import lexicons as L
from tastemeter.functions import text as T
from tastemeter.functions.dates import posting_time
from tastemeter.functions.porter import stem as porter_stem
from tastemeter.operators.text import cleaned_text
from tastemeter.session import materialize

MATCH_MODES = ("substring", "stem")


def clean_keyword(keyword: str) -> str:
    """A keyword cleaned like a review: tokens, stop words out, stems, space-joined."""
    import re

    low = keyword.lower()
    kept = re.sub(r"[^a-z\s]", "", low).split()
    kept = [t for t in kept if len(t) >= T.MIN_TOKEN_LENGTH and t not in set(T.STOP_WORDS)]
    return " ".join(porter_stem(t) for t in kept)


def keyword_hit(text: Column, keywords, match: str = "substring") -> Column:
    """True when any keyword occurs in the cleaned text under the given match mode.

    ``substring``: the keyword is a literal substring of the text.
    ``stem``: the keyword, cleaned like a review, equals a whole token or a
    contiguous token sequence; keywords that clean to nothing never match.
    """
    if match not in MATCH_MODES:
        raise ValueError(f"match must be one of {MATCH_MODES}, got {match!r}")
    if match == "substring":
        hits = [text.contains(F.lit(k)) for k in keywords]
    else:
        padded = F.concat(F.lit(" "), text, F.lit(" "))
        cleaned = sorted({clean_keyword(k) for k in keywords} - {""})
        hits = [padded.contains(F.lit(f" {k} ")) for k in cleaned]
    if not hits:
        return F.lit(False)
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return F.coalesce(out, F.lit(False))


def tag_keywords(df: DataFrame, lexicon=None, match: str = "substring",
                 text_col: str = "cleaned_review", out_col: str = "categories") -> DataFrame:
    """Add the list of lexicon categories (in lexicon order) whose keywords occur."""
    lexicon = lexicon or L.ASPECT_MENTIONS
    text = F.col(text_col)
    tags = [F.when(keyword_hit(text, kws, match), F.lit(cat)) for cat, kws in lexicon.items()]
    return df.withColumn(out_col, F.array_compact(F.array(*tags)))


def aspect_mentions(df: DataFrame, lexicon=None, match: str = "substring",
                    text_col: str = "cleaned_review", label_col: str = "sentiment") -> DataFrame:
    """Reviews per aspect and sentiment that mention the aspect; zeros included."""
    lexicon = lexicon or L.ASPECT_MENTIONS
    text, label = F.col(text_col), F.col(label_col)
    aggs, rows = [], []
    for i, (aspect, kws) in enumerate(lexicon.items()):
        hit = keyword_hit(text, kws, match)
        for j, sentiment in enumerate(("Positive", "Negative")):
            aggs.append(F.count_if(hit & (label == sentiment)).alias(f"c{i}_{j}"))
            rows.append(f"'{aspect}', '{sentiment}', c{i}_{j}")
    counts = df.agg(*aggs)
    return counts.selectExpr(f"stack({len(rows)}, {', '.join(rows)}) AS (aspect, sentiment, count)")


def aspect_impact(df: DataFrame, lexicon=None, match: str = "substring",
                  text_col: str = "cleaned_review", rating_col: str = "Rating",
                  label_col: str = "sentiment") -> DataFrame:
    """Per aspect: mean rating, percent positive and count of the reviews mentioning it."""
    lexicon = lexicon or L.ASPECT_IMPACT
    text, rating, label = F.col(text_col), F.col(rating_col), F.col(label_col)
    aggs, rows = [], []
    for i, (aspect, kws) in enumerate(lexicon.items()):
        hit = keyword_hit(text, kws, match)
        aggs += [F.avg(F.when(hit, rating)).alias(f"r{i}"),
                 F.avg(F.when(hit, F.when(label == "Positive", 100.0).otherwise(0.0))).alias(f"p{i}"),
                 F.count_if(hit).alias(f"n{i}")]
        rows.append(f"'{aspect}', r{i}, p{i}, n{i}")
    counts = df.agg(*aggs)
    return counts.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (aspect, avg_rating, pos_percentage, mention_count)")


def key_issues(df: DataFrame, lexicon=None, match: str = "substring",
               text_col: str = "cleaned_review", label_col: str = "sentiment") -> DataFrame:
    """Negative reviews per complaint type, as a percent of all negative reviews.

    Issues with no matching review are left out.
    """
    lexicon = lexicon or L.KEY_ISSUES
    negative = df.filter(F.col(label_col) == "Negative")
    text = F.col(text_col)
    aggs = [F.count("*").alias("total")]
    rows = []
    for i, (issue, kws) in enumerate(lexicon.items()):
        aggs.append(F.count_if(keyword_hit(text, kws, match)).alias(f"c{i}"))
        rows.append(f"'{issue}', c{i}")
    counts = negative.agg(*aggs)
    stacked = counts.selectExpr("total", f"stack({len(rows)}, {', '.join(rows)}) AS (issue, count)")
    return (stacked.filter(F.col("count") > 0)
            .select("issue", "count", (F.col("count") * 100.0 / F.col("total")).alias("percentage")))


def issue_counts(text_col: str, negative: Column, lexicon: dict = L.KEY_ISSUES, match: str = "substring") -> list[Column]:
    """Counts of the ``negative`` rows, as ``negative_reviews``, and of those that show each issue."""
    return [F.count_if(negative).alias("negative_reviews"),
            *[F.count_if(negative & keyword_hit(F.col(text_col), words, match)).alias(issue)
              for issue, words in lexicon.items()]]


def venue_issues(df: DataFrame, lexicon=None, match: str = "substring", text_col: str = "Review",
                 rating_col: str = "Rating", venue_col: str = "Restaurant") -> DataFrame:
    """Per venue and complaint type: how many negative reviews show it, beside the share over all venues.

    ``df`` holds raw review texts; only those of negative reviews are stemmed.  Venues are
    told apart exactly as written, null being one of them; issues that a venue doesn't have
    are left out.  The counts are stored once, and both shares come from them.
    """
    lexicon = lexicon or L.KEY_ISSUES
    negative = df.filter(F.col(rating_col) < 3).select(
        F.col(venue_col).alias("Restaurant"), F.col(rating_col).alias("rating"), cleaned_text(text_col).alias("text"))
    counts = negative.groupBy("Restaurant").agg(*issue_counts("text", F.col("rating") < 3, lexicon, match))
    pairs = ", ".join(f"'{issue}', {issue}" for issue in lexicon)
    by_venue = materialize(counts.selectExpr(
        "Restaurant", "negative_reviews", f"stack({len(lexicon)}, {pairs}) AS (issue, count)"))
    overall = by_venue.groupBy("issue").agg(
        (100.0 * F.sum("count") / F.sum("negative_reviews")).alias("overall_percentage"))
    return by_venue.filter("count > 0").join(F.broadcast(overall), "issue").select(
        "Restaurant", "issue", "negative_reviews", "count",
        (100.0 * F.col("count") / F.col("negative_reviews")).alias("percentage"), "overall_percentage")


def monthly_trend(df: DataFrame, lexicon=None, match: str = "substring", text_col: str = "Review",
                  rating_col: str = "rating_value", time_col: str = "Time") -> DataFrame:
    """Ratings and complaint types by the month in which reviews were posted.

    A review counts in its own month however late its line comes; those without a
    readable time share a null month.  Only texts of negative reviews are stemmed.
    """
    lexicon = lexicon or L.KEY_ISSUES
    rows = df.select(
        F.date_format(posting_time(time_col), "yyyy-MM").alias("month"), F.col(rating_col).alias("rating"),
        cleaned_text(F.when(F.col(rating_col) < 3, F.col(text_col))).alias("text"))
    return rows.groupBy("month").agg(F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating"),
                                     *issue_counts("text", F.col("rating") < 3, lexicon, match))


def least_squares(rows: list[tuple[tuple[int, ...], int, float]]) -> list[float | None]:
    """Amounts, after a constant, that describe the values best; None where several would do.

    ``rows`` are (marks, how many, sum of their values).  The equations are solved exactly.
    """
    size = len(rows[0][0]) + 1 if rows else 0
    table = [[Fraction(0)] * (size + 1) for _ in range(size)]
    for marks, n, total in rows:
        x = (1, *marks)
        for i in range(size):
            for j in range(size):
                table[i][j] += x[i] * x[j] * n
            table[i][size] += x[i] * Fraction(total)
    leading: dict[int, list[Fraction]] = {}
    for column in range(size):
        row = next((r for r in table if r[column] and not any(r is done for done in leading.values())), None)
        if row is None:
            continue
        row[:] = [v / row[column] for v in row]
        for other in table:
            if other is not row and other[column]:
                other[:] = [a - other[column] * b for a, b in zip(other, row)]
        leading[column] = row
    free = set(range(size)) - set(leading)
    return [float(leading[j][size]) if j in leading and not any(leading[j][k] for k in free) else None
            for j in range(1, size)]


def issue_rating_cost(df: DataFrame, lexicon=None, match: str = "substring", text_col: str = "Review",
                      rating_col: str = "rating_value") -> DataFrame:
    """How many stars each complaint type goes with, the others held equal, and what the mean rating would gain.

    Reviews are counted by the issues they show together, at most 32 combinations for five
    issues, and least squares are solved on those counts.
    """
    lexicon, spark = lexicon or L.KEY_ISSUES, df.sparkSession
    texts = df.select(F.col(rating_col).alias("rating"), cleaned_text(text_col).alias("text"))
    groups = texts.groupBy(*[keyword_hit(F.col("text"), words, match).cast("int").alias(issue)
                             for issue, words in lexicon.items()]).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")).collect()
    rows = [(tuple(r[issue] for issue in lexicon), r["n"], r["total"]) for r in groups]
    stars = least_squares(rows) or [None] * len(lexicon)
    n = sum(r[1] for r in rows)
    shown = [sum(count for marks, count, _ in rows if marks[i]) for i in range(len(lexicon))]
    return spark.createDataFrame(
        [(issue, count, s, None if s is None else -s * count / n) for issue, count, s in zip(lexicon, shown, stars)],
        "issue string, reviews long, stars double, rating_gain double")


def unexplained_complaints(prepared: DataFrame, k: int = 20, lexicon=None, match: str = "substring") -> DataFrame:
    """Words and pairs of words that set apart the negative reviews that no complaint type covers.

    A phrase counts once for each review.  Ranked by its share of the unexplained reviews less
    its share of the positive ones, compared as whole numbers, so that equal differences tie.
    """
    every = [word for words in (lexicon or L.KEY_ISSUES).values() for word in words]
    text, positive = F.col("cleaned_review"), F.col("sentiment") == "Positive"
    rows = materialize(prepared.filter(positive | ~keyword_hit(text, every, match)).select(
        positive.alias("positive"), T.words("cleaned_review", 1).alias("words")))
    after = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("b"))
    phrases = F.array_distinct(F.concat("words", F.array_compact(
        F.transform(after, lambda pair: F.concat(pair["a"], F.lit(" "), pair["b"])))))
    totals = {r["positive"]: r["count"] for r in rows.groupBy("positive").count().collect()}
    good, bad = (F.lit(totals.get(kind) or 1).cast("decimal(19,0)") for kind in (True, False))
    counts = rows.select("positive", F.explode(phrases).alias("phrase")).groupBy("phrase").agg(
        F.count_if(~F.col("positive")).alias("unexplained_count"), F.count_if("positive").alias("positive_count"))
    lead = F.col("unexplained_count").cast("decimal(19,0)") * good - F.col("positive_count").cast("decimal(19,0)") * bad
    top = counts.withColumn("lead", lead).filter("lead > 0").orderBy(F.desc("lead"), "phrase").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("lead"), "phrase")).alias("rank"), "phrase", "unexplained_count",
        "positive_count", (F.col("unexplained_count") / F.lit(totals.get(False) or 1)).alias("unexplained_share"),
        (F.col("positive_count") / F.lit(totals.get(True) or 1)).alias("positive_share"))


def top_words(df: DataFrame, k: int = 20, min_length: int = 3,
              text_col: str = "cleaned_review", label_col: str = "sentiment") -> DataFrame:
    """The ``k`` most frequent words per sentiment, ties by word; ranked 1..k.

    Word counts are combined map-side, and the rank filter lets Spark keep only
    each task's local top ``k`` per sentiment before the final shuffle.
    """
    counts = (df.select(label_col, F.explode(T.words(text_col, min_length)).alias("Word"))
              .groupBy(label_col, "Word").agg(F.count("*").alias("Frequency")))
    w = Window.partitionBy(label_col).orderBy(F.desc("Frequency"), F.asc("Word"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(F.col(label_col).alias("sentiment"), F.col("rank").cast("int"),
                         "Word", "Frequency")


def restaurant_sentiment_summary(df: DataFrame, name_col: str = "Restaurant",
                                 rating_col: str = "rating") -> DataFrame:
    """Per venue (exact name, null its own group): reviews, mean rating, positive share."""
    r = F.col(rating_col)
    return df.groupBy(F.col(name_col).alias("Restaurant")).agg(
        F.count("*").alias("reviews"),
        F.avg(r).alias("avg_rating"),
        (F.count_if(r > 3) / F.nullif(F.count_if(r != 3), F.lit(0))).alias("positive_share"))
