"""Synthetic tables sampled from small pools of edge-case values to force duplicate keys and ties."""

from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from claimlake.defaults import REPORT_TIME
from claimlake.history.queries import RESTORE_POINT
from claimlake.schemas import RELEASE_COLUMNS
from tests import made_up
from tests.made_up import CODE, MEASURES, NPI, make_row

# The (NPI, code) pairs (`a|b`, `c`) and (`a`, `b|c`) produce a claim key collision.
EDGE_CASE_NPIS = [NPI, " 000000003", "é5", "", "a|b", "a", "😀", "\uffee"]
KNOWN_NPIS = EDGE_CASE_NPIS + [f"{number:010}" for number in range(30)]
KNOWN_CODES = [CODE, "J4471", "j4471", "0", "00100", "9Z", "", "b|c", "c"]
NPIS = [NPI] * 20 + EDGE_CASE_NPIS * 2 + KNOWN_NPIS + ["unknown"] * 3
CODES = [CODE] * 4 + KNOWN_CODES + ["unknown"]
PLACES = ["O", "O", "F", "F", None, "", "f"]
AMOUNTS = [
    None,
    0,
    0.01,
    -0.01,
    0.5,
    3,
    3,
    12.35,
    100,
    -41.2,
    500000,
    500000.01,
    9999999999.99,
]
YEARS = [2018, 2020, 2021, 2022, 2022]
LOAD_DATES = [date(2023, 6, 1), date(2023, 9, 9)]
TEXTS = [None, "", " ", "NA", "Dorvan", " DORÉ ", "Tudor, Jr."]
TEXTS += ['the "big" one', "two\nlines", "5%_\\"]
NUMERIC_STRINGS = ["", "7", " 12.345 ", "-0.005", "+1e3", ".5", "5."]
NUMERIC_STRINGS += ["1,234.56", "$41.20", "*", "1e10", "99.95"]
USERS = [
    "analyst001@claims.example",
    "Analyst001@Claims.Example",
    "b@claims.example",
    "",
    None,
]

# Timestamps at, just before and just after each time boundary used by the reports.
TIME_BOUNDARIES = [
    *(REPORT_TIME - timedelta(days) for days in (30, 7, 1, 0)),
    RESTORE_POINT,
]
BOUNDARY_TIMESTAMPS = [
    bound + timedelta(microseconds=offset)
    for bound in TIME_BOUNDARIES
    for offset in (-1, 0, 1)
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    claims = generate_claims(rng, 800)
    return {
        "raw_claims": claims,
        "raw_providers": generate_providers(rng),
        "raw_procedures": generate_procedures(rng),
        "claim_changes": generate_changes(rng, claims, 300),
        "payer_claims": generate_deliveries(rng, 300),
        "release_records": generate_malformed_release(rng),
        "user_region_mapping": generate_grants(rng, "allowed_region", "West", "South"),
        "user_facility_mapping": generate_grants(
            rng, "allowed_entity_type", "Individual", "Unknown"
        ),
        "query_history": generate_query_history(rng, 300),
        "task_history": generate_task_history(rng, 300),
        "table_storage": generate_table_storage(rng, 60),
    }


def sample_values(rng: Random, **choices: list) -> dict:
    """Sample one value for each keyword from its list of choices."""
    return {name: rng.choice(values) for name, values in choices.items()}


def generate_claims(rng: Random, count: int) -> list[dict]:
    measures = dict.fromkeys(MEASURES, AMOUNTS) | {
        "tot_benes": [None, 0, 11, -3, 9999999999]
    }
    keys = {
        "npi": NPIS,
        "code": CODES,
        "year": YEARS,
        "place": PLACES,
        "load_date": LOAD_DATES,
    }
    rows = [
        made_up.claim(**sample_values(rng, **keys, **measures)) for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 10)


def generate_providers(rng: Random) -> list[dict]:
    choices = {
        **dict.fromkeys(
            ["last_org_name", "first_name", "mi", "crdntls", "city"], TEXTS
        ),
        "state": ["CA", "CA", "CA", "TX", "TX", "NY", "NY", "PR", "ca", "ZZ", "", None],
        "ent_cd": ["I", "I", "I", "I", "O", "i", None],
        "type": ["Cardiology"] * 9 + ["cardiology", "Other", "", None, *"ABCDEFG"],
        "ruca": [None, 1, 3, 3.5, 4, 6, 6.1, 9, 9.9, 10, 99, -1],
        "mdcr_prtcptg_ind": ["Y", "N", "y", None],
        "st1": ["1 Elm St", " 1 ELM ST ", "2 Oak Rd", "3 Ash Ln", " ", None],
        "zip5": ["00001", "00002", "", None],
    }
    load_keys = rng.sample(list(product(KNOWN_NPIS, YEARS[:-1], LOAD_DATES)), 120)
    rows = [
        made_up.make_provider(
            npi, year, loaded=load_date, **sample_values(rng, **choices)
        )
        for npi, year, load_date in load_keys
    ]
    return rows + rows[:5]


def generate_procedures(rng: Random) -> list[dict]:
    choices = {"text": TEXTS, "drug": ["Y", "n", None]}
    load_keys = rng.sample(list(product(KNOWN_CODES, YEARS[:-1], LOAD_DATES)), 30)
    rows = [
        made_up.procedure(code, year, loaded=load_date, **sample_values(rng, **choices))
        for code, year, load_date in load_keys
    ]
    return rows + rows[:5]


def generate_changes(rng: Random, base_claims: list[dict], count: int) -> list[dict]:
    """Generate a shuffled change log, including deletes of missing rows and inserts on existing keys."""
    existing = rng.sample(base_claims, min(len(base_claims), 40))
    new = [
        claim | sample_values(rng, load_date=[date(2024, 1, 9)], data_year=YEARS)
        for claim in existing
    ]
    choices = {
        "action": ["INSERT", "INSERT", "INSERT", "DELETE", "DELETE", "insert"],
        "of_claim": existing + new,
        "update": [False, False, True],
        "at": BOUNDARY_TIMESTAMPS,
        "statement": list(range(1, 60)),
    }
    ids = rng.sample(range(-count, 3 * count), count)
    return [
        made_up.make_change(change_id, **sample_values(rng, **choices))
        for change_id in ids
    ]


def generate_deliveries(rng: Random, count: int) -> list[dict]:
    service_dates = [
        "1970-01-01",
        "2022-09-30",
        "2022-10-01",
        "2022-12-31",
        "2023-01-01",
        "2023-07-01",
    ]
    # DST edge cases: in New York, the first timestamp is nonexistent and the last is ambiguous.
    timestamps = ["2023-03-12 02:30", "2023-03-12 03:00", "2023-03-12 03:59:59.999999"]
    timestamps.append("2023-11-05 01:30")
    choices = {
        "claim_id": [f"C{number}" for number in range(60)]
        + ["c1", "C1 ", ""]
        + ["HOT"] * 30,
        "member_id": ["M1", "m1", "M2", "M3", ""],
        "provider_npi": [*EDGE_CASE_NPIS[:4], None],
        "service_date": [None, *map(date.fromisoformat, service_dates)],
        "icd10_primary": ["E11.9", " z00", "", None],
        **dict.fromkeys(["billed_amount", "allowed_amount", "paid_amount"], AMOUNTS),
        "claim_status": ["PENDING", "PAID", " denied ", "DENIED", "REVERSED", None],
        "source_file_name": ["a.csv", "A.csv", None],
        "loaded_at": [None, *map(datetime.fromisoformat, timestamps)],
    }
    ids = rng.sample(range(3 * count), count)
    return [
        made_up.make_delivery(feed_row_id, **sample_values(rng, **choices))
        for feed_row_id in ids
    ]


def generate_malformed_release(rng: Random) -> list[dict]:
    """Generate release records for CSV files with deliberately malformed headers and rows."""
    choices = {name: TEXTS for name in [*RELEASE_COLUMNS, "extra"]}
    choices |= dict.fromkeys([*MEASURES, "rndrng_prvdr_ruca"], NUMERIC_STRINGS)
    choices |= {
        "rndrng_npi": [*EDGE_CASE_NPIS, "1" * 11],
        "hcpcs_cd": CODES,
        "place_of_srvc": PLACES,
    }
    records = []
    for file_index, (name, year) in enumerate(
        {"b.csv": 2022, "B.csv": 2022, "a.csv": 2023}.items()
    ):
        columns = rng.sample(list(choices), len(choices) - file_index) + ["hcpcs_cd"]
        header, *data = made_up.format_csv_records(
            [sample_values(rng, **choices) for _ in range(60)], columns
        )
        data += ["", " \t", "cut,short", data[0], data[1] + ",surplus", ",,,"]
        rng.shuffle(data)
        lines = ["\ufeff" + header.replace(",", " , "), *data]
        records += made_up.make_release_records(
            name, lines, year, first_no=1 + 7 * file_index
        )
    records += made_up.make_release_records("empty.csv", ["Rndrng_NPI"], 2021)
    rng.shuffle(records)
    return records


def generate_grants(rng: Random, column: str, *labels: str) -> list[dict]:
    grants = [("everything@claims.example", label) for label in ("ALL", *labels)]
    grants += [(USERS[0], labels[0]), ("nothing@claims.example", None)]
    grants += [
        (rng.choice(USERS), rng.choice([*labels, "all", None])) for _ in range(12)
    ]
    return [{"user_principal_name": user, column: label} for user, label in grants]


def generate_query_history(rng: Random, count: int) -> list[dict]:
    metric_values = [None, 0, 50, 150, 300, -50, 5_368_709, 2**62]
    choices = {
        "query_text": [
            "select 1",
            "FROM RAW.CLAIMS",
            "x\nraw\nclaims",
            "raw😀claims" * 20,
            None,
        ],
        "warehouse_name": ["MAIN_WH", "MAIN_WH", "main_wh", None],
        "warehouse_size": ["X-Small", "Medium", "", None],
        "start_time": BOUNDARY_TIMESTAMPS,
        "execution_status": ["SUCCESS", "SUCCESS", "FAIL", None],
        **dict.fromkeys(
            ["execution_ms", "queued_ms", "compile_ms", "bytes_scanned"], metric_values
        ),
        "credits_used": [None, 0.0025, 1.000001],
    }
    return [
        make_row("query_history", query_id=n, **sample_values(rng, **choices))
        for n in range(count)
    ]


def generate_task_history(rng: Random, count: int) -> list[dict]:
    choices = {
        "task_name": ["MERGE", "MERGE", "merge", ""],
        "stream_name": [None, *(f"S{number}" for number in range(40))],
        "task_state": ["succeeded", "Succeeded", "skipped", "failed"],
        "scheduled_time": BOUNDARY_TIMESTAMPS,
        **dict.fromkeys(
            ["query_start_time", "completed_time"], [None, None, *BOUNDARY_TIMESTAMPS]
        ),
        "error_message": TEXTS,
    }
    return [
        make_row("task_history", run_id=n, **sample_values(rng, **choices))
        for n in range(count)
    ]


def generate_table_storage(rng: Random, count: int) -> list[dict]:
    sizes = [None, 0, 536_870, 536_871, 2**26, 2**62]
    choices = {
        "table_catalog": ["PROD", "DEV"],
        "table_schema": ["RAW", "RAW", "raw"],
        "table_name": [
            "RAW_CLAIMS",
            "RAW\nCLAIMS_OLD",
            "RAW😀CLAIMS",
            "RAWCLAIMS",
            "raw_claims",
        ],
        **dict.fromkeys(["active_bytes", "time_travel_bytes", "failsafe_bytes"], sizes),
    }
    return [
        make_row("table_storage", table_id=n, **sample_values(rng, **choices))
        for n in range(count)
    ]
