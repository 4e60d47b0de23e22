"""Multiple-choice question jobs over conversation turns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kavir.operators import evaluation, token_ids
from kavir.sources import read_table


def expand_choices(spark: SparkSession, base: str) -> DataFrame:
    """One text per question and choice: the context once, then the ending.

    A conversation with at least five turns is a question: its first turn (by turn) is the
    context and the next four are the endings of choices 0 to 3.
    """
    conv = read_table(spark, base, "conversations").select("conv_id", "turn", "text")
    w = Window.partitionBy("conv_id").orderBy("turn", "text")
    ranked = conv.withColumn("_n", F.row_number().over(w)).withColumn("_total", F.count(F.lit(1)).over(Window.partitionBy("conv_id")))
    usable = ranked.filter(F.col("_total") >= 5)
    context = usable.filter(F.col("_n") == 1).select("conv_id", F.col("text").alias("_context"))
    endings = usable.filter((F.col("_n") >= 2) & (F.col("_n") <= 5)).select(
        "conv_id", (F.col("_n") - 2).cast("int").alias("choice"), F.col("text").alias("_ending")
    )
    return endings.join(context, "conv_id").select(
        "conv_id", "choice", F.concat_ws(" ", F.col("_context"), F.col("_ending")).alias("text")
    )


EXPAND_CHOICES_SQL = """
WITH r AS (SELECT conv_id, text, row_number() OVER (PARTITION BY conv_id ORDER BY turn, text) AS n,
                  count(*) OVER (PARTITION BY conv_id) AS total FROM conversations),
c AS (SELECT conv_id, text AS context FROM r WHERE n = 1 AND total >= 5)
SELECT r.conv_id, CAST(n - 2 AS INTEGER) AS choice, concat_ws(' ', c.context, r.text) AS text
FROM r JOIN c USING (conv_id) WHERE n BETWEEN 2 AND 5
"""


# Instruction placed before every multiple-choice prompt.
INSTRUCTION = "Choose the ending that best continues the context. Answer with A, B, C or D."
LETTERS = ["A", "B", "C", "D"]


def _question_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per question: context and the four endings in choice order."""
    conv = read_table(spark, base, "conversations").select("conv_id", "turn", "text")
    w = Window.partitionBy("conv_id").orderBy("turn", "text")
    ranked = conv.withColumn("_n", F.row_number().over(w)).withColumn("_total", F.count(F.lit(1)).over(Window.partitionBy("conv_id")))
    usable = ranked.filter((F.col("_total") >= 5) & (F.col("_n") <= 5))
    return usable.groupBy("conv_id").agg(
        F.max(F.when(F.col("_n") == 1, F.col("text"))).alias("context"),
        F.array(*[F.max(F.when(F.col("_n") == k + 2, F.col("text"))) for k in range(4)]).alias("endings"),
    )


def prompt(context, endings) -> F.Column:
    """The question as prompt text: context, lettered endings, answer cue."""
    lines = [F.concat(F.lit("Context: "), context)] + [
        F.concat(F.lit(f"{LETTERS[k]}) "), F.element_at(endings, k + 1)) for k in range(4)
    ]
    return F.concat_ws("\n", *lines, F.lit("Answer:"))


def answer_choices(spark: SparkSession, base: str) -> DataFrame:
    """Score every choice, pick the best per question, and build the prompts for it.

    The scorer is a column over ``(context, ending)``; the default is the cosine of hashed
    term vectors (a lexical stand-in; a language-model scorer can be plugged in the same
    way). Prompts: an instruction prompt, and a few-shot prompt whose example is the first
    benchmark passage.
    """
    from kavir.operators.search import cosine, hashed_vectors
    from kavir.operators.text import tokens

    q = _question_rows(spark, base)
    per_choice = q.select("conv_id", "context", F.posexplode("endings").alias("choice", "ending"))
    vec = hashed_vectors(
        hashed_vectors(per_choice.withColumn("_c", tokens(F.lower("context"))).withColumn("_e", tokens(F.lower("ending"))), "_c", "cv"),
        "_e", "ev",
    )
    scored = vec.withColumn("score", cosine(F.col("cv"), F.col("ev")))
    best = scored.groupBy("conv_id").agg(
        F.max_by(F.struct("choice", "score"), F.struct("score", -F.col("choice"))).alias("b")
    ).select("conv_id", F.col("b.choice").cast("int").alias("predicted_choice"), F.col("b.score").alias("score"))
    first = read_table(spark, base, "benchmark").orderBy("item_id").limit(1).select("text").collect()
    example = first[0]["text"] if first else ""
    prompts = q.select(
        "conv_id",
        F.concat_ws("\n\n", F.lit(INSTRUCTION), prompt(F.col("context"), F.col("endings"))).alias("instruction_prompt"),
        F.concat_ws(
            "\n\n", F.lit(INSTRUCTION), F.lit(f"Example: {example}"), prompt(F.col("context"), F.col("endings"))
        ).alias("few_shot_prompt"),
    )
    return best.join(prompts, "conv_id")


def _questions(spark: SparkSession, base: str) -> DataFrame:
    """Stored questions; labels other than 0 to 3 count as null."""
    label = F.when(F.col("label").between(0, 3), F.col("label"))
    return read_table(spark, base, "choice_questions").withColumn("label", label)


def choice_token_ids(spark: SparkSession, base: str, vocabulary: DataFrame | None = None, max_len: int = 512) -> DataFrame:
    """Padded token ids and attention masks of every choice of every question."""
    endings = F.array(*(f"ending{i}" for i in range(4)))
    texts = read_table(spark, base, "choice_questions").select(
        "question_id", "sent1", "sent2", F.posexplode(endings).alias("choice", "ending")
    ).select("question_id", "choice", F.concat_ws(" ", "sent1", "sent2", "ending").alias("text"))
    return token_ids.encode_and_pad(texts, ["question_id", "choice"], vocabulary, max_len)


#: How an example reads, stated before the examples.
PATTERN = "[CLS] Pattern: Context -> Correct Ending [SEP]"
DIRECTIONS = (
    "Select the most plausible continuation for the given context.\n"
    "Choose from the provided options and respond with the number (0-3) of the correct choice.\n\n"
)


def few_shot_prompts(spark: SparkSession, base: str, num_examples: int = 2) -> DataFrame:
    """Per question a prompt with solved examples before it, and one with an instruction.

    The examples are the first question of each label in turn; they get no prompts themselves.
    """
    questions = _questions(spark, base)
    first = questions.filter("label is not null").groupBy("label").agg(
        F.min_by(F.struct("question_id", "sent1", "sent2", *(f"ending{i}" for i in range(4))), "question_id").alias("q")
    )
    solved = sorted(first.collect(), key=lambda r: r.label)[:num_examples]  # one row per label at most
    examples = [f"{r.q.sent1} {r.q.sent2} -> {r.q[f'ending{r.label}']} [SEP]" for r in solved]
    return questions.filter(~F.col("question_id").isin([r.q.question_id for r in solved])).select(
        "question_id",
        F.concat_ws(" ", F.lit(" ".join([PATTERN, *examples])), "sent1", "sent2", F.lit("-> [SEP]")).alias("few_shot_prompt"),
        F.concat(F.lit(f"{DIRECTIONS}Context: "), "sent1", F.lit("\nQuestion: "), "sent2").alias("instruction_prompt"),
    )


FEW_SHOT_PROMPTS_SQL = """
WITH e AS (
  SELECT label, min(question_id) AS question_id, row_number() OVER (ORDER BY label) AS i
  FROM choice_questions WHERE label BETWEEN 0 AND 3 GROUP BY label ORDER BY label LIMIT 2
), s AS (
  SELECT string_agg(concat(sent1, ' ', sent2, ' -> ', [ending0, ending1, ending2, ending3][q.label + 1], ' [SEP] '), '' ORDER BY i) AS shown
  FROM choice_questions q JOIN e USING (question_id)
)
SELECT question_id, concat('[CLS] Pattern: Context -> Correct Ending [SEP] ', shown, sent1, ' ', sent2, ' -> [SEP]'),
       concat('Select the most plausible continuation for the given context.', chr(10),
              'Choose from the provided options and respond with the number (0-3) of the correct choice.', chr(10), chr(10),
              'Context: ', sent1, chr(10), 'Question: ', sent2)
FROM choice_questions, s WHERE question_id NOT IN (SELECT question_id FROM e)
"""


def one_vs_rest_roc(spark: SparkSession, base: str) -> DataFrame:
    """ROC curve and area of each choice against the others, from a model's scores of the choices.

    Scores count if there are four finite ones. A choice that is always or never right has no curve.
    """
    finite = F.forall("choice_scores", lambda s: s.isNotNull() & ~F.isnan(s) & (F.abs(s) != float("inf")))
    top = F.array_max("choice_scores")  # taken off all scores, so that exp can't overflow
    powers = F.transform("choice_scores", lambda s: F.exp(s - top))
    scored = _questions(spark, base).filter(F.col("label").isNotNull() & (F.size("choice_scores") == 4) & finite).select(
        "label", powers.alias("e"), F.aggregate(powers, F.lit(0.0), lambda a, x: a + x).alias("total")
    )
    curves = spark.createDataFrame([], "class int, probability double, fpr double, tpr double, auc double")
    present = {r.label for r in scored.select("label").distinct().collect()}
    for k in sorted(present) if len(present) > 1 else []:
        p = F.round(F.col("e")[k] / F.col("total"), 9)
        points = evaluation.binary_roc(scored.select((F.col("label") == k).cast("int").alias("y"), p.alias("p")))
        probability = F.when(F.col("score") != float("inf"), F.col("score"))
        curves = curves.unionByName(points.select(F.lit(k).alias("class"), probability.alias("probability"), "fpr", "tpr", "auc"))
    return curves


ONE_VS_REST_ROC_SQL = """
WITH q AS (
  SELECT label, list_transform(choice_scores, lambda s: exp(s - list_max(choice_scores))) AS e FROM choice_questions
  WHERE label BETWEEN 0 AND 3 AND len(choice_scores) = 4 AND len(list_filter(choice_scores, lambda s: isfinite(s))) = 4
), c AS (SELECT k AS class, round(e[k + 1] / list_sum(e), 9) AS p, label = k AS y FROM q, range(4) t(k)),
g AS (SELECT class, p, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM c GROUP BY ALL),
r AS (
  SELECT class, p, sum(neg) OVER down / sum(neg) OVER whole AS fpr, sum(pos) OVER down / sum(pos) OVER whole AS tpr FROM g
  WINDOW down AS (PARTITION BY class ORDER BY p DESC), whole AS (PARTITION BY class)
  UNION ALL SELECT class, NULL, 0, 0 FROM g GROUP BY class HAVING sum(pos) > 0 AND sum(neg) > 0
), a AS (SELECT *, lag(fpr) OVER w AS f0, lag(tpr) OVER w AS t0 FROM r WINDOW w AS (PARTITION BY class ORDER BY fpr, tpr))
SELECT CAST(class AS INTEGER), p, fpr, tpr, sum((fpr - f0) * (tpr + t0) / 2) OVER (PARTITION BY class) FROM a
"""
