"""Course analytics over student information, registrations, assessments and submissions.

A course is the pair ``(code_module, code_presentation)``.  Several questions attribute a
student's scores to every course the student registered for: submissions are joined to
registrations on the student alone (``student_join``), so a score counts once per registration.
``module_average_score`` attributes each score through its assessment instead.

Ratios over a group are one conditional aggregate (``count_if / count``), never two aggregates
joined together.  Comparisons with a group mean aggregate first and join the small per-group
table back; adaptive execution broadcasts it when it is small and otherwise keeps a sort-merge
join with skew splitting, rather than a window whose partition would hold a whole assessment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import ratio
from tidewater.operators.quantiles import exact_quantiles, null_safe_join
from tidewater.sources.tables import read_table

COURSE = ["code_module", "code_presentation"]
PASSING = ["Pass", "Distinction"]
DROPPED = ["Fail", "Withdrawn"]


def student_join(submissions: DataFrame, registration: DataFrame) -> DataFrame:
    """Each submission paired with each registration of the same student (student only)."""
    return submissions.select("id_student", "id_assessment", "score").join(
        registration.select("id_student", *COURSE), "id_student", "inner")


def with_course(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Submissions with the course of their assessment; unknown assessments drop out."""
    return submissions.join(assessments.select("id_assessment", *COURSE, "date"),
                            "id_assessment", "inner")


# ---------------------------------------------------------------- filters

def student_submissions(submissions: DataFrame, id_student=None) -> DataFrame:
    """All submissions of one student; by default the student with the most rows (ties to the
    smallest id), found by one aggregate and joined as a single row."""
    if id_student is not None:
        return submissions.filter(F.col("id_student") == F.lit(id_student))
    busiest = (submissions.groupBy("id_student").agg(F.count(F.lit(1)).alias("n"))
               .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("id_student").alias("s")))
                    .alias("b"))
               .select(F.col("b.s").alias("id_student")))
    return (submissions.join(F.broadcast(busiest), "id_student", "left_semi")
            .select(*submissions.columns))


def students_by_result(info: DataFrame, result: str = "Withdrawn") -> DataFrame:
    return info.filter(F.col("final_result") == F.lit(result)).select(*COURSE, "id_student")


def late_registrations(registration: DataFrame) -> DataFrame:
    return registration.filter(F.col("date_registration") > 0)


def repeat_students(info: DataFrame) -> DataFrame:
    return info.filter(F.col("num_of_prev_attempts") > 0)


def module_assessments(assessments: DataFrame, module: str = "DPT") -> DataFrame:
    return assessments.filter(F.col("code_module") == F.lit(module))


# ---------------------------------------------------------------- joins

def passed_student_scores(info: DataFrame, submissions: DataFrame,
                          assessments: DataFrame) -> DataFrame:
    """Submissions of students who passed a course, attributed to that course."""
    passed = info.filter(F.col("final_result").isin(PASSING)).select(
        *COURSE, "id_student", "final_result")
    subs = with_course(submissions, assessments).select(
        "id_student", *COURSE, "id_assessment", "date_submitted", "score")
    return passed.join(subs, ["id_student", *COURSE], "inner").select(
        *COURSE, "id_student", "final_result", "id_assessment", "date_submitted", "score")


def top_scorers(submissions: DataFrame) -> DataFrame:
    """Every submission equal to its assessment's best non-null score; ties kept."""
    best = submissions.groupBy("id_assessment").agg(F.max("score").alias("__best"))
    return (submissions.join(best, "id_assessment")
            .filter(F.col("score") == F.col("__best"))
            .select("id_assessment", "id_student", "date_submitted", "score"))


def above_assessment_average(submissions: DataFrame) -> DataFrame:
    """Submissions strictly above the mean score of their assessment."""
    means = submissions.groupBy("id_assessment").agg(F.avg("score").alias("assessment_avg"))
    return (submissions.join(means, "id_assessment")
            .filter(F.col("score") > F.col("assessment_avg"))
            .select("id_assessment", "id_student", "score", "assessment_avg"))


def above_module_average(submissions: DataFrame, registration: DataFrame) -> DataFrame:
    """Student-joined rows scoring strictly above their module's mean over those rows."""
    j = student_join(submissions, registration)
    means = j.groupBy("code_module").agg(F.avg("score").alias("avg_score"))
    return (j.join(means, "code_module")
            .filter(F.col("score") > F.col("avg_score"))
            .select("id_student", "code_module", "score", "avg_score"))


def student_course_average(submissions: DataFrame, registration: DataFrame) -> DataFrame:
    """Mean score per course and student, scores joined on the student alone."""
    return (student_join(submissions, registration)
            .groupBy(*COURSE, "id_student").agg(F.avg("score").alias("avg_score")))


def course_mean_of_means(submissions: DataFrame, registration: DataFrame) -> DataFrame:
    """Unweighted mean over students of their course means."""
    return (student_course_average(submissions, registration).groupBy(*COURSE)
            .agg(F.count("avg_score").alias("students"),
                 F.avg("avg_score").alias("mean_of_means")))


def above_course_average(submissions: DataFrame, registration: DataFrame) -> DataFrame:
    """Students whose course mean exceeds the course's mean of student means."""
    per_student = student_course_average(submissions, registration).withColumnRenamed(
        "avg_score", "student_avg")
    per_course = per_student.groupBy(*COURSE).agg(F.avg("student_avg").alias("course_avg"))
    return (per_student.join(per_course, COURSE)
            .filter(F.col("student_avg") > F.col("course_avg"))
            .select(*COURSE, "id_student", "student_avg", "course_avg"))


def course_average_score(submissions: DataFrame, registration: DataFrame) -> DataFrame:
    """Submission-weighted mean score per course, scores joined on the student alone."""
    return (student_join(submissions, registration).groupBy(*COURSE)
            .agg(F.avg("score").alias("avg_score")))


def distinction_without_submission(info: DataFrame, submissions: DataFrame) -> DataFrame:
    """Distinction enrolments whose student has no submission at all (a true anti-join)."""
    return (info.filter(F.col("final_result") == "Distinction")
            .join(submissions.select("id_student"), "id_student", "left_anti")
            .select(*COURSE, "id_student"))


def resubmission_pairs(submissions: DataFrame) -> DataFrame:
    """Ordered pairs of one student's submissions to one assessment on different days."""
    dated = submissions.filter(F.col("date_submitted").isNotNull()).select(
        "id_assessment", "id_student", "date_submitted", "score")
    # Only groups with two different dates can pair; the self-join sees just those rows.
    keys = ["id_assessment", "id_student"]
    resubmitted = (dated.groupBy(*keys)
                   .agg(F.min("date_submitted").alias("__lo"), F.max("date_submitted")
                        .alias("__hi"))
                   .filter(F.col("__lo") != F.col("__hi")).select(*keys))
    candidates = dated.join(resubmitted, keys, "left_semi")
    a = candidates.alias("a")
    b = candidates.alias("b")
    return (a.join(b, (F.col("a.id_assessment") == F.col("b.id_assessment"))
                   & (F.col("a.id_student") == F.col("b.id_student"))
                   & (F.col("a.date_submitted") != F.col("b.date_submitted")))
            .select(F.col("a.id_assessment").alias("id_assessment"),
                    F.col("a.id_student").alias("id_student"),
                    F.col("a.date_submitted").alias("date_a"),
                    F.col("b.date_submitted").alias("date_b"),
                    F.col("a.score").alias("score_a"),
                    F.col("b.score").alias("score_b")))


# ---------------------------------------------------------------- aggregates

def student_average_score(submissions: DataFrame) -> DataFrame:
    return submissions.groupBy("id_student").agg(F.avg("score").alias("avg_score"))


def course_enrolment(df: DataFrame, name: str = "registrations") -> DataFrame:
    """Rows per course (not distinct students)."""
    return df.groupBy(*COURSE).agg(F.count(F.lit(1)).alias(name))


def submissions_per_student(submissions: DataFrame) -> DataFrame:
    return submissions.groupBy("id_student").agg(F.count(F.lit(1)).alias("submissions"))


def distinct_modules(assessments: DataFrame) -> DataFrame:
    return assessments.select("code_module").filter(F.col("code_module").isNotNull()).distinct()


def module_average_score(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Mean score per module, each submission attributed through its assessment."""
    return (with_course(submissions, assessments).groupBy("code_module")
            .agg(F.avg("score").alias("avg_score")))


def module_median_score(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Exact median of the non-null scores per module."""
    scores = with_course(submissions, assessments).select("code_module", "score")
    return exact_quantiles(scores, "score", [0.5], ["code_module"]).select(
        "code_module", "n", F.col("q0").alias("median_score"))


def passed_average_score(info: DataFrame, submissions: DataFrame,
                         assessments: DataFrame) -> DataFrame:
    return (passed_student_scores(info, submissions, assessments).groupBy(*COURSE)
            .agg(F.avg("score").alias("avg_score")))


def course_pass_rate(info: DataFrame, above: float = 0.5) -> DataFrame:
    """Courses where the share of Pass or Distinction rows is strictly above ``above``."""
    rates = info.groupBy(*COURSE).agg(
        ratio(F.count_if(F.col("final_result").isin(PASSING)), F.count(F.lit(1)))
        .alias("pass_rate"))
    return rates.filter(F.col("pass_rate") > F.lit(above))


def hard_assessments(submissions: DataFrame, mark: float = 50.0, above: float = 0.8
                     ) -> DataFrame:
    """Assessments where strictly more than ``above`` of the rows scored below ``mark``."""
    shares = submissions.groupBy("id_assessment").agg(
        ratio(F.count_if(F.col("score") < F.lit(mark)), F.count(F.lit(1))).alias("low_share"))
    return shares.filter(F.col("low_share") > F.lit(above))


def repeated_submissions(submissions: DataFrame) -> DataFrame:
    """(assessment, student) pairs with more than one dated submission row."""
    return (submissions.groupBy("id_assessment", "id_student")
            .agg(F.count("date_submitted").alias("n"))
            .filter(F.col("n") > 1))


def course_dropout_rate(info: DataFrame) -> DataFrame:
    """Percentage of Fail or Withdrawn rows per course, descending; null when there are none."""
    k = F.count_if(F.col("final_result").isin(DROPPED))
    rates = info.groupBy(*COURSE).agg(
        F.try_divide(F.nullif(k, F.lit(0)).cast("double") * 100.0,
                     F.count(F.lit(1)).cast("double")).alias("dropout_rate"))
    return rates.orderBy(F.col("dropout_rate").desc_nulls_last(), *COURSE)


def top_activity(vle: DataFrame) -> DataFrame:
    """The most common (module, activity type) pair; ties to the smallest pair."""
    counts = vle.groupBy("code_module", "activity_type").agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(F.min(F.struct((-F.col("n")).alias("neg"), "code_module",
                                     "activity_type")).alias("b"))
    return best.select(F.col("b.code_module").alias("code_module"),
                       F.col("b.activity_type").alias("activity_type"),
                       (-F.col("b.neg")).alias("n"))


def submission_delay(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Days from due date to submission per course: rows, mean delay, share submitted late."""
    rows = with_course(submissions, assessments).filter(
        F.col("date_submitted").isNotNull() & F.col("date").isNotNull())
    delay = (F.col("date_submitted") - F.col("date"))
    return rows.groupBy(*COURSE).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(delay).alias("avg_delay"),
        ratio(F.count_if(delay > 0), F.count(F.lit(1))).alias("late_share"))


def course_submission_coverage(registration: DataFrame, submissions: DataFrame,
                               assessments: DataFrame) -> DataFrame:
    """Per course: distinct registered students, how many of them submitted at least one of
    the course's assessments, and that share."""
    registered = registration.select(*COURSE, "id_student").distinct()
    submitted = (with_course(submissions, assessments).select(*COURSE, "id_student")
                 .distinct().join(registered, COURSE + ["id_student"], "left_semi"))
    counts = registered.groupBy(*COURSE).agg(F.count(F.lit(1)).alias("registered"))
    active = submitted.groupBy(*COURSE).agg(F.count(F.lit(1)).alias("submitted"))
    return (counts.join(active, COURSE, "left")
            .select(*COURSE, "registered", F.coalesce("submitted", F.lit(0)).alias("submitted"),
                    ratio(F.coalesce("submitted", F.lit(0)), "registered").alias("coverage")))


def results_by_age_band(info: DataFrame) -> DataFrame:
    return info.groupBy("age_band", "final_result").agg(F.count(F.lit(1)).alias("n"))


def group_summary(df: DataFrame, keys: list[str], measure: str, prefix: str) -> DataFrame:
    """Row count plus mean and exact median of a measure per group (null keys form groups)."""
    moments = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                    F.avg(measure).alias(f"mean_{prefix}"))
    medians = exact_quantiles(df, measure, [0.5], keys).select(
        *keys, F.col("q0").alias(f"median_{prefix}"))
    return null_safe_join(moments, medians, keys, "left")


def credits_group_summary(info: DataFrame) -> DataFrame:
    return group_summary(info, ["gender", "age_band"], "studied_credits", "credits")


def course_grades(info: DataFrame, assessments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Weighted mean of each enrolment's best scores over all assessments of its course.

    An assessment without a score counts as 0.  ``scored_weight`` is the share of the course's weight that has
    a score.  Both are null where a course's weights add up to 0.
    """
    best = submissions.groupBy("id_assessment", "id_student").agg(F.max("score").alias("score")).where(
        "score is not null")
    scored = best.join(assessments.select("id_assessment", *COURSE, "weight"), "id_assessment").groupBy(
        *COURSE, "id_student").agg(F.sum(F.col("weight") * F.col("score")).alias("points"),
                                   F.sum("weight").alias("scored"))
    weights = assessments.groupBy(*COURSE).agg(F.sum("weight").alias("weight"))
    enrolments = info.select(*COURSE, "id_student", "final_result").dropDuplicates([*COURSE, "id_student"])
    return (enrolments.join(scored, [*COURSE, "id_student"], "left").join(weights, COURSE, "left")
            .fillna(0.0, ["points", "scored"])
            .select(*COURSE, "id_student", ratio("points", "weight").alias("grade"),
                    ratio("scored", "weight").alias("scored_weight"), "final_result"))


def enrolment_union(info: DataFrame, registration: DataFrame) -> DataFrame:
    """Student information then registrations, stacked by column name, missing columns null."""
    a = info.withColumn("source", F.lit("info"))
    b = registration.withColumn("source", F.lit("registration"))
    stacked = a.unionByName(b, allowMissingColumns=True)
    cols = ["source"] + info.columns + [c for c in registration.columns if c not in info.columns]
    return stacked.select(*cols)


# ---------------------------------------------------------------- jobs on a table folder

def _t(spark, base, name):
    return read_table(spark, base, name)


def distinction_without_submission_job(spark: SparkSession, base: str) -> DataFrame:
    return distinction_without_submission(_t(spark, base, "student_info"),
                                          _t(spark, base, "student_assessment"))


def resubmission_pairs_job(spark, base):
    return resubmission_pairs(_t(spark, base, "student_assessment"))


def student_average_score_job(spark, base):
    return student_average_score(_t(spark, base, "student_assessment"))


def course_enrolment_job(spark, base):
    return course_enrolment(_t(spark, base, "student_registration"))


def submissions_per_student_job(spark, base):
    return submissions_per_student(_t(spark, base, "student_assessment"))


def distinct_modules_job(spark, base):
    return distinct_modules(_t(spark, base, "assessments"))


def module_average_score_job(spark, base):
    return module_average_score(_t(spark, base, "student_assessment"),
                                _t(spark, base, "assessments"))


def student_course_average_job(spark, base):
    return student_course_average(_t(spark, base, "student_assessment"),
                                  _t(spark, base, "student_registration"))


def course_mean_of_means_job(spark, base):
    return course_mean_of_means(_t(spark, base, "student_assessment"),
                                _t(spark, base, "student_registration"))


def course_average_score_job(spark, base):
    return course_average_score(_t(spark, base, "student_assessment"),
                                _t(spark, base, "student_registration"))


def student_submissions_job(spark, base):
    return student_submissions(_t(spark, base, "student_assessment"))


def students_by_result_job(spark, base):
    return students_by_result(_t(spark, base, "student_info"))


def late_registrations_job(spark, base):
    return late_registrations(_t(spark, base, "student_registration"))


def repeat_students_job(spark, base):
    return repeat_students(_t(spark, base, "student_info"))


def module_assessments_job(spark, base):
    return module_assessments(_t(spark, base, "assessments"))


def passed_student_scores_job(spark, base):
    return passed_student_scores(_t(spark, base, "student_info"),
                                 _t(spark, base, "student_assessment"),
                                 _t(spark, base, "assessments"))


def top_scorers_job(spark, base):
    return top_scorers(_t(spark, base, "student_assessment"))


def above_assessment_average_job(spark, base):
    return above_assessment_average(_t(spark, base, "student_assessment"))


def above_module_average_job(spark, base):
    return above_module_average(_t(spark, base, "student_assessment"),
                                _t(spark, base, "student_registration"))


def above_course_average_job(spark, base):
    return above_course_average(_t(spark, base, "student_assessment"),
                                _t(spark, base, "student_registration"))


def passed_average_score_job(spark, base):
    return passed_average_score(_t(spark, base, "student_info"),
                                _t(spark, base, "student_assessment"),
                                _t(spark, base, "assessments"))


def course_pass_rate_job(spark, base):
    return course_pass_rate(_t(spark, base, "student_info"))


def hard_assessments_job(spark, base):
    return hard_assessments(_t(spark, base, "student_assessment"))


def repeated_submissions_job(spark, base):
    return repeated_submissions(_t(spark, base, "student_assessment"))


def course_dropout_rate_job(spark, base):
    return course_dropout_rate(_t(spark, base, "student_info"))


def top_activity_job(spark, base):
    return top_activity(_t(spark, base, "vle_sites"))


def module_median_score_job(spark, base):
    return module_median_score(_t(spark, base, "student_assessment"),
                               _t(spark, base, "assessments"))


def submission_delay_job(spark, base):
    return submission_delay(_t(spark, base, "student_assessment"),
                            _t(spark, base, "assessments"))


def course_submission_coverage_job(spark, base):
    return course_submission_coverage(_t(spark, base, "student_registration"),
                                      _t(spark, base, "student_assessment"),
                                      _t(spark, base, "assessments"))


def results_by_age_band_job(spark, base):
    return results_by_age_band(_t(spark, base, "student_info"))


def credits_group_summary_job(spark, base):
    return credits_group_summary(_t(spark, base, "student_info"))


def course_grades_job(spark, base):
    return course_grades(_t(spark, base, "student_info"), _t(spark, base, "assessments"),
                         _t(spark, base, "student_assessment"))


def enrolment_union_job(spark, base):
    return enrolment_union(_t(spark, base, "student_info"),
                           _t(spark, base, "student_registration"))


# ---------------------------------------------------------------- the same results in SQL

_J = """(SELECT s.id_student, s.id_assessment, s.score, r.code_module, r.code_presentation
        FROM student_assessment s JOIN student_registration r ON s.id_student = r.id_student)"""

DISTINCTION_WITHOUT_SUBMISSION_SQL = """
SELECT code_module, code_presentation, id_student FROM student_info i
WHERE final_result = 'Distinction'
  AND NOT EXISTS (SELECT 1 FROM student_assessment s WHERE s.id_student = i.id_student)
"""
RESUBMISSION_PAIRS_SQL = """
SELECT a.id_assessment, a.id_student, a.date_submitted AS date_a, b.date_submitted AS date_b,
       a.score AS score_a, b.score AS score_b
FROM student_assessment a JOIN student_assessment b
  ON a.id_assessment = b.id_assessment AND a.id_student = b.id_student
 AND a.date_submitted <> b.date_submitted
"""
STUDENT_AVERAGE_SCORE_SQL = """
SELECT id_student, AVG(score) AS avg_score FROM student_assessment GROUP BY id_student
"""
COURSE_ENROLMENT_SQL = """
SELECT code_module, code_presentation, COUNT(*) AS registrations
FROM student_registration GROUP BY 1, 2
"""
SUBMISSIONS_PER_STUDENT_SQL = """
SELECT id_student, COUNT(*) AS submissions FROM student_assessment GROUP BY id_student
"""
DISTINCT_MODULES_SQL = """
SELECT DISTINCT code_module FROM assessments WHERE code_module IS NOT NULL
"""
MODULE_AVERAGE_SCORE_SQL = """
SELECT a.code_module, AVG(s.score) AS avg_score
FROM student_assessment s JOIN assessments a ON s.id_assessment = a.id_assessment
GROUP BY 1
"""
STUDENT_COURSE_AVERAGE_SQL = f"""
SELECT code_module, code_presentation, id_student, AVG(score) AS avg_score
FROM {_J} j GROUP BY 1, 2, 3
"""
COURSE_MEAN_OF_MEANS_SQL = f"""
SELECT code_module, code_presentation, COUNT(avg_score) AS students,
       AVG(avg_score) AS mean_of_means
FROM ({STUDENT_COURSE_AVERAGE_SQL}) t GROUP BY 1, 2
"""
COURSE_AVERAGE_SCORE_SQL = f"""
SELECT code_module, code_presentation, AVG(score) AS avg_score FROM {_J} j GROUP BY 1, 2
"""
STUDENT_SUBMISSIONS_SQL = """
WITH busiest AS (
  SELECT id_student FROM student_assessment GROUP BY id_student
  ORDER BY COUNT(*) DESC, id_student LIMIT 1)
SELECT s.* FROM student_assessment s JOIN busiest b ON s.id_student = b.id_student
"""
STUDENTS_BY_RESULT_SQL = """
SELECT code_module, code_presentation, id_student FROM student_info
WHERE final_result = 'Withdrawn'
"""
LATE_REGISTRATIONS_SQL = """
SELECT * FROM student_registration WHERE date_registration > 0
"""
REPEAT_STUDENTS_SQL = """
SELECT * FROM student_info WHERE num_of_prev_attempts > 0
"""
MODULE_ASSESSMENTS_SQL = """
SELECT * FROM assessments WHERE code_module = 'DPT'
"""
PASSED_STUDENT_SCORES_SQL = """
SELECT i.code_module, i.code_presentation, i.id_student, i.final_result, s.id_assessment,
       s.date_submitted, s.score
FROM student_info i
JOIN (SELECT s.*, a.code_module, a.code_presentation FROM student_assessment s
      JOIN assessments a ON s.id_assessment = a.id_assessment) s
  ON i.id_student = s.id_student AND i.code_module = s.code_module
 AND i.code_presentation = s.code_presentation
WHERE i.final_result IN ('Pass', 'Distinction')
"""
TOP_SCORERS_SQL = """
SELECT s.id_assessment, s.id_student, s.date_submitted, s.score
FROM student_assessment s
JOIN (SELECT id_assessment, MAX(score) AS m FROM student_assessment GROUP BY 1) b
  ON s.id_assessment = b.id_assessment AND s.score = b.m
"""
ABOVE_ASSESSMENT_AVERAGE_SQL = """
SELECT s.id_assessment, s.id_student, s.score, b.m AS assessment_avg
FROM student_assessment s
JOIN (SELECT id_assessment, AVG(score) AS m FROM student_assessment GROUP BY 1) b
  ON s.id_assessment = b.id_assessment
WHERE s.score > b.m
"""
ABOVE_MODULE_AVERAGE_SQL = f"""
WITH j AS {_J}, m AS (SELECT code_module, AVG(score) AS avg_score FROM j GROUP BY 1)
SELECT j.id_student, j.code_module, j.score, m.avg_score
FROM j JOIN m ON j.code_module = m.code_module WHERE j.score > m.avg_score
"""
ABOVE_COURSE_AVERAGE_SQL = f"""
WITH s AS ({STUDENT_COURSE_AVERAGE_SQL}),
     c AS (SELECT code_module, code_presentation, AVG(avg_score) AS course_avg FROM s
           GROUP BY 1, 2)
SELECT s.code_module, s.code_presentation, s.id_student, s.avg_score AS student_avg,
       c.course_avg
FROM s JOIN c ON s.code_module = c.code_module AND s.code_presentation = c.code_presentation
WHERE s.avg_score > c.course_avg
"""
PASSED_AVERAGE_SCORE_SQL = f"""
SELECT code_module, code_presentation, AVG(score) AS avg_score
FROM ({PASSED_STUDENT_SCORES_SQL}) p GROUP BY 1, 2
"""
COURSE_PASS_RATE_SQL = """
SELECT * FROM (
  SELECT code_module, code_presentation,
         COUNT(*) FILTER (WHERE final_result IN ('Pass', 'Distinction')) / COUNT(*)
           AS pass_rate
  FROM student_info GROUP BY 1, 2) t
WHERE pass_rate > 0.5
"""
HARD_ASSESSMENTS_SQL = """
SELECT * FROM (
  SELECT id_assessment, COUNT(*) FILTER (WHERE score < 50) / COUNT(*) AS low_share
  FROM student_assessment GROUP BY 1) t
WHERE low_share > 0.8
"""
REPEATED_SUBMISSIONS_SQL = """
SELECT id_assessment, id_student, COUNT(date_submitted) AS n
FROM student_assessment GROUP BY 1, 2 HAVING COUNT(date_submitted) > 1
"""
COURSE_DROPOUT_RATE_SQL = """
SELECT code_module, code_presentation,
       100.0 * NULLIF(COUNT(*) FILTER (WHERE final_result IN ('Fail', 'Withdrawn')), 0)
         / COUNT(*) AS dropout_rate
FROM student_info GROUP BY 1, 2
"""
TOP_ACTIVITY_SQL = """
SELECT code_module, activity_type, COUNT(*) AS n FROM vle_sites
GROUP BY 1, 2 ORDER BY n DESC, code_module, activity_type LIMIT 1
"""
MODULE_MEDIAN_SCORE_SQL = """
SELECT a.code_module, COUNT(s.score) AS n, MEDIAN(s.score) AS median_score
FROM student_assessment s JOIN assessments a ON s.id_assessment = a.id_assessment
WHERE s.score IS NOT NULL GROUP BY 1
"""
SUBMISSION_DELAY_SQL = """
SELECT a.code_module, a.code_presentation, COUNT(*) AS n,
       AVG(s.date_submitted - a.date) AS avg_delay,
       COUNT(*) FILTER (WHERE s.date_submitted - a.date > 0) / COUNT(*) AS late_share
FROM student_assessment s JOIN assessments a ON s.id_assessment = a.id_assessment
WHERE s.date_submitted IS NOT NULL AND a.date IS NOT NULL
GROUP BY 1, 2
"""
RESULTS_BY_AGE_BAND_SQL = """
SELECT age_band, final_result, COUNT(*) AS n FROM student_info GROUP BY 1, 2
"""
CREDITS_GROUP_SUMMARY_SQL = """
SELECT gender, age_band, COUNT(*) AS rows, AVG(studied_credits) AS mean_credits,
       MEDIAN(studied_credits)::DOUBLE AS median_credits
FROM student_info GROUP BY 1, 2
"""
ENROLMENT_UNION_SQL = """
SELECT 'info' AS source, code_module, code_presentation, id_student, gender, region,
       highest_education, imd_band, age_band, num_of_prev_attempts, studied_credits,
       disability, final_result, NULL::INTEGER AS date_registration,
       NULL::INTEGER AS date_unregistration
FROM student_info
UNION ALL
SELECT 'registration', code_module, code_presentation, id_student, NULL, NULL, NULL, NULL,
       NULL, NULL::INTEGER, NULL::INTEGER, NULL, NULL, date_registration, date_unregistration
FROM student_registration
"""
COURSE_SUBMISSION_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT code_module, code_presentation, id_student FROM student_registration),
s AS (SELECT DISTINCT a.code_module, a.code_presentation, s.id_student
      FROM student_assessment s JOIN assessments a ON s.id_assessment = a.id_assessment)
SELECT r.code_module, r.code_presentation, COUNT(*) AS registered,
       COUNT(s.id_student) AS submitted, COUNT(s.id_student) / COUNT(*) AS coverage
FROM r LEFT JOIN s ON r.code_module = s.code_module
  AND r.code_presentation = s.code_presentation AND r.id_student = s.id_student
GROUP BY 1, 2
"""

COURSE_GRADES_SQL = """
WITH best AS (
  SELECT id_assessment, id_student, max(score) AS score FROM student_assessment GROUP BY ALL)
SELECT i.code_module, i.code_presentation, i.id_student,
       CASE WHEN sum(a.weight) <> 0 THEN sum(a.weight * coalesce(b.score, 0)) / sum(a.weight) END AS grade,
       CASE WHEN sum(a.weight) <> 0 THEN coalesce(sum(a.weight) FILTER (WHERE b.score IS NOT NULL), 0) / sum(a.weight)
       END AS scored_weight, i.final_result
FROM (SELECT DISTINCT code_module, code_presentation, id_student, final_result FROM student_info) i
LEFT JOIN assessments a USING (code_module, code_presentation)
LEFT JOIN best b ON b.id_assessment = a.id_assessment AND b.id_student = i.id_student
GROUP BY ALL
"""
