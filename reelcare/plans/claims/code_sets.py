"""The drug, diagnosis and procedure codes that define each cohort.

A code may belong to several cohorts. Each table's rules are evaluated in one scan of the lists.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.rules import KeywordRule, keyword_classify, matching_labels
from reelcare.operators.joins import anti_join_null_aware, skew_join
from reelcare.plans.claims.study import DEFAULT_STUDY, StudyConfig
from reelcare.sources.releases import publish_table
from reelcare.sources.tables import read_table
from reelcare.workspace import resolve_output_folder

# Spellings of the diabetes types in diagnosis descriptions. Pipes and trailing spaces are
# literal, so a description that ends in "type 2" is not classified.
DIABETES_TYPES = (
    KeywordRule("OTHERS", ["UNSPECIFIED TYPE"]),
    KeywordRule(
        "TYPE 2",
        ["TYPE2", "TYPE 2 ", "TYPE II ", "TYPEII ", "TYPE||", "TYPE || "],
        ["DIABETES"],
    ),
    KeywordRule(
        "TYPE 1",
        ["TYPE1", "TYPE 1 ", "TYPE I ", "TYPEI", "TYPE|", "TYPE | "],
        ["DIABETES"],
    ),
)

# ICD-10 codes for obesity (O99.21x) and bariatric surgery (O99.84x) that complicate a pregnancy.
PREGNANCY_CODES = (
    "O99.210",
    "O99.211",
    "O99.212",
    "O99.213",
    "O99.214",
    "O99.215",
    "O99.840",
    "O99.841",
    "O99.842",
    "O99.843",
    "O99.844",
    "O99.845",
)

# ICD-10 codes of the obesity subtypes. They are matched exactly, never by prefix.
OBESITY_SUBTYPES = {
    "induced": ("E66.0", "E66.09", "E66.1", "E66.8", "E66.9"),
    "morbid": ("E66.01", "E66.2"),
    "overweight": ("E66",),
    "pediatric": ("Z68.53", "Z68.54"),
}

# Cardiovascular disease, sleep apnoea, hypertension and dyslipidaemia.
COMORBIDITY_GROUPS = ("DX_CV", "DX_OSA", "DX_HYP", "DX_DYS")


def in_list(list_name: str) -> Column:
    """Return a predicate for rows of ``code_lists`` that belong to the named list."""
    return F.col("list_name") == list_name


def cohort_rules(study: StudyConfig = DEFAULT_STUDY) -> dict[str, Column]:
    """Return each cohort's predicate on the rows of the code lists."""
    code = F.col("code")
    brand = F.col("brand")
    drug_class = F.col("drug_class")
    is_obesity_drug = in_list("drugs_a")
    is_diabetes_drug = in_list("drugs_b")
    is_injectable = brand.isin(*study.injectables)
    is_focus_brand = brand == study.focus_brand
    is_pregnancy_code = in_list("diagnosis_dim") & code.isin(*PREGNANCY_CODES)
    return {
        "rx_any": is_obesity_drug,
        "rx_injectable": is_obesity_drug & is_injectable,
        "rx_focus": is_obesity_drug & is_focus_brand,
        "rx_other_injectable": is_obesity_drug & is_injectable & ~is_focus_brand,
        "rx_oral_branded": is_obesity_drug
        & F.expr("is_branded = 'Y'")
        & ~is_injectable,
        "rx_generic": is_obesity_drug & F.expr("is_branded = 'N'"),
        "rx_glp1": is_diabetes_drug & (drug_class == "GLP1"),
        "rx_t2d": is_diabetes_drug
        & F.expr("patient_type = 'TYPE 2'")
        & ~drug_class.isin("GLUCAGON_MKT", "OTHERS"),
        "rx_brand_b1": is_diabetes_drug & (brand == "MORVUND"),
        "rx_brand_b2": is_diabetes_drug & (brand == "OXTHEL"),
        "dx_obesity": in_list("diagnosis_list") | is_pregnancy_code,
        "px_obesity": in_list("procedure_list"),
        "dx_t2d": in_list("diagnosis_text")
        & ~code.startswith("O")
        & (diabetes_type() == "TYPE 2"),
    }


def diabetes_type() -> Column:
    """Classify a code's ``description`` as 'TYPE 1', 'TYPE 2' or 'OTHERS'."""
    return keyword_classify("description", DIABETES_TYPES, "OTHERS")


def cohort_codes(
    code_lists: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return distinct ``cohort``/``code`` pairs for the 13 drug, diagnosis and procedure cohorts."""
    return _apply_rules(code_lists, cohort_rules(study)).distinct()


def comorbidity_codes(code_lists: DataFrame) -> DataFrame:
    """Return distinct ``cohort``/``code`` pairs for the six comorbidity and obesity-subtype cohorts.

    'preg_bariatric' contains the pregnancy codes that are not already obesity diagnoses. This
    follows SQL NOT IN semantics: if the obesity list contains a null code, the cohort is empty.
    """
    code = F.col("code")
    is_obesity = in_list("diagnosis_list")
    rules = {
        name: is_obesity & code.isin(*codes) for name, codes in OBESITY_SUBTYPES.items()
    }
    rules["comorbid"] = in_list("comorbidity_codes") & F.col("code_group").isin(
        *COMORBIDITY_GROUPS
    )
    pregnancy_codes = code_lists.filter(
        in_list("diagnosis_dim") & code.isin(*PREGNANCY_CODES)
    )
    additional_codes = anti_join_null_aware(
        pregnancy_codes, code_lists.filter(is_obesity), "code"
    )
    additional_codes = additional_codes.selectExpr("'preg_bariatric' AS cohort", "code")
    return _apply_rules(code_lists, rules).union(additional_codes).distinct()


def all_codes(code_lists: DataFrame, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Return the union of ``cohort_codes`` and ``comorbidity_codes``."""
    return cohort_codes(code_lists, study).union(comorbidity_codes(code_lists))


def code_set_tables(
    spark: SparkSession, data_dir: str, study: StudyConfig
) -> dict[str, DataFrame]:
    """Return both code set tables, keyed by published table name."""
    code_lists = read_table(spark, data_dir, "code_lists")
    return {
        "cohort_code_sets": cohort_codes(code_lists, study),
        "comorbidity_code_sets": comorbidity_codes(code_lists),
    }


def filter_by_code_list(
    claims: DataFrame, code_lists: DataFrame, list_name: str
) -> DataFrame:
    """Return the claims whose code is in the named list."""
    codes = code_lists.filter(in_list(list_name)).select("code").distinct()
    return skew_join(claims, codes, ["code"], "left_semi")


def drug_brands(
    code_lists: DataFrame, list_names: Sequence[str] = ("drugs_a",)
) -> DataFrame:
    """Return distinct non-null ``code``/``brand`` pairs from the named drug lists."""
    drugs = code_lists.filter(F.col("list_name").isin(*list_names))
    return drugs.select("code", "brand").dropna().distinct()


def injectable_brands(code_lists: DataFrame, study: StudyConfig) -> DataFrame:
    """Return ``drug_brands`` filtered to the injectable obesity drugs."""
    return drug_brands(code_lists).filter(F.col("brand").isin(*study.injectables))


def diagnosis_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each diagnosis description as type 1 diabetes, type 2 diabetes or other."""
    diagnoses = read_table(spark, data_dir, "code_lists").filter(
        in_list("diagnosis_text")
    )
    return (
        diagnoses.select("code", "description")
        .distinct()
        .withColumn("type_label", diabetes_type())
    )


def cohort_code_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the 13 code sets that define the cohorts, replacing the existing table."""
    codes = cohort_codes(read_table(spark, data_dir, "code_lists"), study)
    return publish_table(
        codes, resolve_output_folder(spark, output_dir), "cohort_code_sets"
    )


def comorbidity_code_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six comorbidity and obesity-subtype code sets, replacing the existing table."""
    codes = comorbidity_codes(read_table(spark, data_dir, "code_lists"))
    return publish_table(
        codes, resolve_output_folder(spark, output_dir), "comorbidity_code_sets"
    )


def _apply_rules(code_lists: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    return code_lists.select(F.explode(matching_labels(rules)).alias("cohort"), "code")
