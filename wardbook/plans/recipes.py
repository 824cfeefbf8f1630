"""Cleaning configuration for each of the five source tables.

Appointments and bills feed the revenue and volume metrics, so they must be complete. The other
three are lookup tables and may retain nulls. Rows and ids are never deduplicated here.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from wardbook.functions.parsing import (
    lenient_date_parser,
    parse_date,
    parse_number,
    parse_time,
)
from wardbook.functions.text import strip_title, strip_upper
from wardbook.operators.cleaning import (
    Constant,
    Median,
    Mode,
    CleaningConfig,
    clean,
    resolve_fill_values,
)
from wardbook.operators.quantiles import MONEY_RESOLUTIONS
from wardbook.parallel import map_in_parallel
from wardbook.plans.labels import NOT_PROVIDED, NOT_SPECIFIED, UNKNOWN
from wardbook.schemas import SOURCE_COLUMNS, Dataset

# Alternative date formats used by staff. Order matters: '03/04/2024' is parsed month first.
RECOVERY_FORMATS = (
    "yyyy-M-d",
    "yyyy-M-d H:mm:ss",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "d.M.yyyy",
    "d MMM yyyy",
)

CLEANING_CONFIGS = {
    "appointments": CleaningConfig(
        SOURCE_COLUMNS["appointments"],
        parsers={"appointment_date": parse_date, "appointment_time": parse_time},
        fills={
            "doctor_id": Constant(UNKNOWN),
            "reason_for_visit": Constant(NOT_SPECIFIED),
            "status": Constant(UNKNOWN),
        },
        drop_incomplete=True,
    ),
    "billing": CleaningConfig(
        SOURCE_COLUMNS["billing"],
        parsers={"bill_date": parse_date, "amount": parse_number},
        fills={"amount": Median(MONEY_RESOLUTIONS)},
        drop_incomplete=True,
    ),
    "doctors": CleaningConfig(
        SOURCE_COLUMNS["doctors"],
        parsers={"phone_number": parse_number, "years_experience": parse_number},
        spellings={"specialization": strip_title},
        fills={
            "phone_number": Median(),
            "years_experience": Median(),
            "email": Constant(NOT_PROVIDED),
        },
    ),
    "patients": CleaningConfig(
        SOURCE_COLUMNS["patients"],
        parsers={
            "date_of_birth": parse_date,
            "contact_number": parse_number,
            "registration_date": parse_date,
        },
        spellings={"gender": strip_upper},
        fills={
            "gender": Constant(UNKNOWN),
            "date_of_birth": Mode(),
            "contact_number": Median(),
            "address": Constant(NOT_PROVIDED),
            "registration_date": Mode(),
            "insurance_provider": Constant(UNKNOWN),
            "insurance_number": Constant(UNKNOWN),
            "email": Constant(NOT_PROVIDED),
        },
    ),
    "treatments": CleaningConfig(
        SOURCE_COLUMNS["treatments"],
        parsers={"cost": parse_number, "treatment_date": parse_date},
        fills={
            "treatment_type": Constant(UNKNOWN),
            "description": Constant(NOT_PROVIDED),
            "cost": Median(MONEY_RESOLUTIONS),
            "treatment_date": Mode(),
        },
    ),
}


def with_date_recovery(
    configs: Mapping[str, CleaningConfig] = CLEANING_CONFIGS,
    formats: Sequence[str] = RECOVERY_FORMATS,
) -> dict[str, CleaningConfig]:
    """Return configs that accept extra date formats, reducing dropped rows and imputed values."""
    lenient_parser = lenient_date_parser(formats)

    def with_lenient_dates(config: CleaningConfig) -> CleaningConfig:
        date_columns = [
            name for name, parser in config.parsers.items() if parser is parse_date
        ]
        return replace(
            config,
            parsers={**config.parsers, **dict.fromkeys(date_columns, lenient_parser)},
        )

    return {table: with_lenient_dates(config) for table, config in configs.items()}


def with_sparse_threshold(
    percent: int, configs: Mapping[str, CleaningConfig] = CLEANING_CONFIGS
) -> dict[str, CleaningConfig]:
    """Return configs that drop a row as sparse if more than `percent` of its cells are missing."""
    return {
        name: replace(config, max_missing_percent=percent)
        for name, config in configs.items()
    }


def resolve_all_fill_values(
    raw: Dataset,
    configs: Mapping[str, CleaningConfig] = CLEANING_CONFIGS,
    columns: Collection[str] | None = None,
) -> dict[str, CleaningConfig]:
    """Return configs with their median and mode fills computed, optionally only for `columns`."""
    resolved = resolve_fill_values(
        [(raw.table(name), config) for name, config in configs.items()], columns
    )
    return dict(zip(configs, resolved, strict=True))


def clean_all(
    raw: Dataset, configs: Mapping[str, CleaningConfig] = CLEANING_CONFIGS
) -> Dataset:
    """Return all five tables, cleaned and typed."""
    configs = resolve_all_fill_values(raw, configs)
    tables = map_in_parallel(
        raw.spark, SOURCE_COLUMNS, lambda name: clean(raw.table(name), configs[name])
    )
    return Dataset(**tables, raw=raw)
