"""Declared schemas, column orders and code domains of the claim tables.

Everything that is specific to work-injury claims (table names, column names,
code values) lives here, so the operators stay generic over an entity key with
many detail tables.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "wonbu_no"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, DT, TS = StringType(), IntegerType(), DoubleType(), DateType(), TimestampNTZType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "claim_master": _schema(
        (KEY, S), ("age", I), ("sex", S), ("jaehaebalsaeng_hyeongtae_fg_cd", S), ("code_nm", S),
        ("geunroja_fg", S), ("jongsaja_jiwi_cd", S), ("gy_hyeongtae_cd", S), ("jikjong_cd", S),
        ("jaehae_wonin", S), ("gyotongsago_yn", S),
    ),
    "care_records": _schema((KEY, S), ("yoyang_ilsu", I), ("ipwon_biyul", D), ("yoyang_jung_samang", S)),
    "physician_opinions": _schema(
        (KEY, S), ("janghae_grade", S), ("juchiui_sogyeon", S), ("last_change_ilsi", DT), ("loaded_at", TS),
    ),
    "care_endings": _schema((KEY, S), ("last_change_ilsi", DT), ("loaded_at", TS)),
    "diagnoses": _schema(
        (KEY, S), ("seungin_fg", S), ("sangbyeong_fg", S), ("sanghae_buwi_cd", S), ("sangbyeong_cd", S),
        ("sangse_sangbyeong_nm", S), ("bojeong_sangbyeong_cd", S), ("bojeong_sangse_sangbyeong_nm", S),
    ),
    "surgeries": _schema((KEY, S), ("suga_cd", S)),
    "exams": _schema((KEY, S), ("suga_cd", S), ("seungin_fg", S), ("jinryo_from_dt", S)),
    "braces": _schema((KEY, S), ("suga_cd", S), ("jy_dt", S)),
    "final_rulings": _schema(
        (KEY, S), ("janghae_grade", S), ("grade_sanjeng_fg", S), ("chiyu_dt", S), ("last_change_ilsi", DT),
    ),
    "part_rulings": _schema((KEY, S), ("janghae_grade", S), ("grade_sanjeng_fg", S), ("buwi_fg", S), ("jwau_fg", S)),
    "grade_codes": _schema(("janhgae_grade", S)),
    "code_vocabulary": _schema(("token", S), ("token_id", LongType())),
}

# Claim-level columns copied unchanged from the claim master into every feature row.
CLAIM_COLUMNS = [
    "sex", "jaehaebalsaeng_hyeongtae_fg_cd", "code_nm", "geunroja_fg", "jongsaja_jiwi_cd",
    "gy_hyeongtae_cd", "jikjong_cd",
]

# The six diagnosis lists; each also exists over main diagnoses with a main_ prefix.
DIAGNOSIS_LIST_COLUMNS = [
    "sanghae_buwi_cd", "sangbyeong_cd", "sangse_sangbyeong_nm",
    "sangbyeong_cd_major", "sangbyeong_cd_middle", "sangbyeong_cd_small",
]
MAIN_DIAGNOSIS_LIST_COLUMNS = [f"main_{c}" for c in DIAGNOSIS_LIST_COLUMNS]

TREATMENT_COLUMNS = ["suga_cd_count", "exam_cd_count", "suga_cd", "exam_cd", "bojogi_cd"]

OPINION_COLUMNS = ["juchiui_sogyeon", "janghae_grade", "janghae_grade_old"]

# Feature row layout shared by every profile: key, integers, floats, then text.
FEATURE_COLUMNS = (
    [KEY, "age", "yoyang_ilsu", "sangbyeong_nunique", "ipwon_biyul", "suga_cd_count", "exam_cd_count"]
    + CLAIM_COLUMNS
    + DIAGNOSIS_LIST_COLUMNS
    + MAIN_DIAGNOSIS_LIST_COLUMNS
    + ["jaehae_wonin", "gyotongsago_yn", "suga_cd", "exam_cd", "bojogi_cd"]
)
FEATURE_COLUMNS_WITH_OPINION = FEATURE_COLUMNS + OPINION_COLUMNS

INT_FEATURES = ["age", "yoyang_ilsu", "sangbyeong_nunique"]
DOUBLE_FEATURES = ["ipwon_biyul", "suga_cd_count", "exam_cd_count"]

# Injury sites (sanghae_buwi_cd): '01' to '20' and '99'.
SITES = [f"{i:02d}" for i in range(1, 21)] + ["99"]

# Body parts (buwi_fg) that have a model: 8 spine, 9 arm, 10 leg.
MODELLED_PARTS = ["8", "9", "10"]
PART_NAMES = {"8": "spine", "9": "arm", "10": "leg"}

# Injury sites related to each modelled body part, used to share the negative sample budget.
RELATED_SITES = {
    "8": ["05", "08", "09"],
    "9": ["06", "07"],
    "10": ["10", "11", "12"],
}

# Share of a part's graded claims drawn again as ungraded (negative) rows.
NEGATIVE_SAMPLE_RATE = 0.05

# Spine labels kept as they are; every other graded spine label becomes '10'.
SPINE_KEPT_LABELS = ["00", "11", "12", "13", "14"]
SPINE_OTHER_LABEL = "10"

# Features each model leaves out, on top of the key and its label.
GATE_DROPPED = ["geunroja_fg", "main_sangbyeong_cd_major", "gyotongsago_yn", "juchiui_sogyeon",
                "janghae_grade", "janghae_grade_old"]
PART_DROPPED = {
    "8": ["geunroja_fg", "jongsaja_jiwi_cd", "gy_hyeongtae_cd", "sangse_sangbyeong_nm", "sangbyeong_cd",
          "main_sangse_sangbyeong_nm", "main_sangbyeong_cd_major", "gyotongsago_yn"],
    "9": ["code_nm", "jongsaja_jiwi_cd"],
    "10": ["geunroja_fg", "jongsaja_jiwi_cd", "sangse_sangbyeong_nm", "main_sangbyeong_cd_major",
           "gyotongsago_yn", "juchiui_sogyeon"],
}

GATE_LABEL = "final_janghae_grade_yn"


def part_label(part: str) -> str:
    return f"buwi_{part}"


def gate_feature_columns() -> list[str]:
    return [c for c in FEATURE_COLUMNS_WITH_OPINION if c not in GATE_DROPPED]


def part_feature_columns(part: str) -> list[str]:
    return [c for c in FEATURE_COLUMNS_WITH_OPINION if c not in PART_DROPPED[part]]


# Grading margin rule: a predicted '14' with P(14) - P(00) below this becomes '00'.
MARGIN_POSITIVE, MARGIN_NEGATIVE, MARGIN = "14", "00", 0.5

# Approval flag for diagnoses and exams, main-diagnosis flag, and ruling kinds that cleaning drops.
APPROVED = "3"
MAIN_DIAGNOSIS = "1"
AGGRAVATED_RULING = "3"
ADJUSTED_RULING = "4"
NO_GRADE_CODE = "0000"
NO_GRADE = "00"
# Recovery dates before this day (as a yyyyMMdd integer) belong to the old grading scheme.
OLDEST_RECOVERY_DATE = 20080701
# Parts on which a side (jwau_fg) is never recorded.
PARTS_WITHOUT_SIDE = ["3", "4", "5", "6", "7", "8"]

# Code-list columns whose items feed the tokenizer vocabulary, in crediting order.
VOCABULARY_COLUMNS = [
    "sanghae_buwi_cd", "sangbyeong_cd", "sangbyeong_cd_major", "sangbyeong_cd_middle",
    "sangbyeong_cd_small", "suga_cd", "exam_cd", "bojogi_cd",
]

PREDICTION_COLUMNS_GRADING = FEATURE_COLUMNS_WITH_OPINION + [
    "buwi_8", "buwi_9", "buwi_10", "final_janghae_grade", "first_input_ilsi", "last_change_ilsi",
]
PREDICTION_COLUMNS_ALARM = FEATURE_COLUMNS + [
    "final_janghae_grade", "buwi_8", "buwi_9", "buwi_10", "first_input_ilsi", "last_change_ilsi",
]


def _feature_type(name: str):
    if name in INT_FEATURES:
        return I
    if name in DOUBLE_FEATURES:
        return D
    if name in ("first_input_ilsi", "last_change_ilsi"):
        return DT
    return S


GRADING_TABLE_SCHEMA = _schema(*[(c, _feature_type(c)) for c in PREDICTION_COLUMNS_GRADING])
ALARM_TABLE_SCHEMA = _schema(*[(c, _feature_type(c)) for c in PREDICTION_COLUMNS_ALARM])


def feature_schema(columns: list[str]) -> StructType:
    return _schema(*[(c, _feature_type(c)) for c in columns])
