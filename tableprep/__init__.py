"""Profile dirty tables and prepare them for analysis: impute, extract dates, clean text, scale."""

from tableprep.functions.dates import FRIDAY_SATURDAY, SATURDAY_SUNDAY
from tableprep.functions.scaling import Scaler
from tableprep.functions.text import (
    ANY_LETTERS_DIGITS_AND_SPACE,
    ASCII_LETTERS_AND_SPACE,
)
from tableprep.models.column_advice import LearnedAdviser
from tableprep.models.language_model import ChatModel, LanguageModelAdviser
from tableprep.operators.dates import (
    date_day_type,
    date_duration,
    extract_date_columns,
    extract_date_feature,
    parse_dates,
    recover_dates,
)
from tableprep.operators.grouped import impute_by_group, scale_by_group
from tableprep.operators.impute import (
    drop_sparse_columns,
    impute_non_numeric,
    impute_numeric,
    impute_table,
)
from tableprep.operators.modes import column_modes
from tableprep.operators.nested import prepare_nested
from tableprep.operators.profile import (
    column_extremes,
    profile_dates,
    profile_missing,
    profile_numeric,
    profile_table,
    profile_text,
)
from tableprep.operators.recommend import (
    recommend_dates,
    recommend_imputation,
    recommend_scaling,
    recommend_text,
    recommend_thresholds,
)
from tableprep.operators.scale import (
    scale_columns,
    scale_minmax,
    scale_zscore,
    to_vector,
)
from tableprep.operators.select import (
    filter_missing,
    filter_non_alpha,
    preview,
    select_numeric,
    select_text,
)
from tableprep.operators.text import (
    clean_text,
    clean_text_columns,
    drop_null_rows,
    recover_numbers,
    strip_non_alpha,
)
from tableprep.plans.guided import (
    auto_dates,
    auto_duration,
    auto_impute,
    auto_scale,
    auto_text,
    prepare,
)
from tableprep.plans.preparation import Preparation
from tableprep.plans.steps import Dates, Duration, Fill, Numbers, Scale, Text
from tableprep.plans.stored import prepare_and_save, prepare_by_month, prepare_csv
from tableprep.sources.csv import read_csv
from tableprep.sources.versions import read_result

__all__ = [
    "ANY_LETTERS_DIGITS_AND_SPACE",
    "ASCII_LETTERS_AND_SPACE",
    "FRIDAY_SATURDAY",
    "SATURDAY_SUNDAY",
    "ChatModel",
    "Dates",
    "Duration",
    "Fill",
    "LanguageModelAdviser",
    "LearnedAdviser",
    "Numbers",
    "Preparation",
    "Scale",
    "Scaler",
    "Text",
    "auto_dates",
    "auto_duration",
    "auto_impute",
    "auto_scale",
    "auto_text",
    "clean_text",
    "clean_text_columns",
    "column_extremes",
    "column_modes",
    "date_day_type",
    "date_duration",
    "drop_null_rows",
    "drop_sparse_columns",
    "extract_date_columns",
    "extract_date_feature",
    "filter_missing",
    "filter_non_alpha",
    "impute_by_group",
    "impute_non_numeric",
    "impute_numeric",
    "impute_table",
    "parse_dates",
    "prepare",
    "prepare_and_save",
    "prepare_by_month",
    "prepare_csv",
    "prepare_nested",
    "preview",
    "profile_dates",
    "profile_missing",
    "profile_numeric",
    "profile_table",
    "profile_text",
    "read_csv",
    "read_result",
    "recommend_dates",
    "recommend_imputation",
    "recommend_scaling",
    "recommend_text",
    "recommend_thresholds",
    "recover_dates",
    "recover_numbers",
    "scale_by_group",
    "scale_columns",
    "scale_minmax",
    "scale_zscore",
    "select_numeric",
    "select_text",
    "strip_non_alpha",
    "to_vector",
]
