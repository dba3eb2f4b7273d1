"""Default normalization rules, used when the input has no ``vocabulary`` table."""

DEFAULT_RULES = {
    # Uppercase disposition code -> category.
    "disposition": {
        "ALREADY_PAID": "positive",
        "ANNOYED": "negative",
        "BALANCE_CONFIRMED": "positive",
        "CB": "positive",
        "CLAIM_PAID": "positive",
        "CLBK": "positive",
        "CP": "positive",
        "DEATH": "negative",
        "DIF": "negative",
        "DISPUTE": "negative",
        "EARLY_DISCONNECT": "negative",
        "FH": "negative",
        "FI": "negative",
        "FIELD_PTP": "positive",
        "FPTP": "positive",
        "GREETING ONLY": "negative",
        "HANG_UP": "negative",
        "HOSTILE": "negative",
        "INFO_GIVEN_NO_RESPONSE": "negative",
        "INTERESTED": "positive",
        "JOBLESS": "negative",
        "LB": "negative",
        "LM": "positive",
        "ME": "negative",
        "MINIMAL_ENGAGEMENT": "negative",
        "NC": "negative",
        "NR": "negative",
        "PAID": "positive",
        "PTP": "positive",
        "RTP": "negative",
        "RTPF": "negative",
        "SH": "negative",
        "WN": "negative",
    },
    # Lowercase alias -> canonical language.
    "language_alias": {
        "bilingual": "unknown",
        "both": "unknown",
        "hi": "hindi",
        "hinglish": "hindi",
        "inconclusive": "unknown",
        "kannda": "kannada",
        "kn": "kannada",
        "mixed": "unknown",
        "multi": "unknown",
        "multi_language": "unknown",
        "multilingual": "unknown",
        "multiple": "unknown",
        "none": "unknown",
        "odisha": "odia",
        "odiya": "odia",
        "or": "odia",
        "oriya": "odia",
        "other": "unknown",
        "string": "unknown",
        "tamilmad": "tamil",
        "tamizh": "tamil",
        "te": "telugu",
        "telegu": "telugu",
        "telulu": "telugu",
        "हिंदी": "hindi",
        "हिन्दी": "hindi",
        "తెలుగు": "telugu",
        "తెలుగులో": "telugu",
        "ಕನ್ನಡ": "kannada",
    },
    # Language -> fallback region for calls with no region.
    "language_region": {
        "assamese": "EAST",
        "bengali": "EAST",
        "gujarati": "WEST",
        "haryanvi": "NORTH",
        "hindi": "NORTH",
        "kannada": "SOUTH",
        "malayalam": "SOUTH",
        "marathi": "WEST",
        "odia": "EAST",
        "punjabi": "NORTH",
        "tamil": "SOUTH",
        "telugu": "SOUTH",
        "urdu": "NORTH",
    },
    # Language -> fallback state for calls with no state.
    "language_state": {
        "assamese": "ASSAM",
        "bengali": "WEST BENGAL",
        "gujarati": "GUJARAT",
        "kannada": "KARNATAKA",
        "malayalam": "KERALA",
        "marathi": "MAHARASHTRA",
        "odia": "ODISHA",
        "punjabi": "PUNJAB",
        "tamil": "TAMIL NADU",
        "telugu": "ANDHRA PRADESH",
    },
    # Lowercase alias -> canonical region. Unmapped values become UNKNOWN.
    "region_alias": {
        "central": "CENTRAL",
        "dubai": "UNKNOWN",
        "east": "EAST",
        "east zone": "EAST",
        "india": "UNKNOWN",
        "north": "NORTH",
        "north zone": "NORTH",
        "north-1": "NORTH",
        "north-2": "NORTH",
        "south": "SOUTH",
        "south -1(tn+kr)": "SOUTH",
        "south -2(ap+tln)": "SOUTH",
        "south zone": "SOUTH",
        "uae": "UNKNOWN",
        "west": "WEST",
        "west zone": "WEST",
    },
    # Lowercase typo, abbreviation or city -> canonical state.
    "state_alias": {
        "andra": "ANDHRA PRADESH",
        "andra pradesh": "ANDHRA PRADESH",
        "ap": "ANDHRA PRADESH",
        "bangalore": "KARNATAKA",
        "chattisgarh": "CHHATTISGARH",
        "chennai": "TAMIL NADU",
        "gujrat": "GUJARAT",
        "harayana": "HARYANA",
        "hisar": "HARYANA",
        "hubli": "KARNATAKA",
        "indore": "MADHYA PRADESH",
        "jaipur": "RAJASTHAN",
        "kalyan": "MAHARASHTRA",
        "kt": "UNKNOWN",
        "madhyapradesh": "MADHYA PRADESH",
        "maharastra": "MAHARASHTRA",
        "mp": "MADHYA PRADESH",
        "mumbai": "MAHARASHTRA",
        "new delhi": "DELHI",
        "orissa": "ODISHA",
        "orrisa": "ODISHA",
        "pch": "UNKNOWN",
        "pune": "MAHARASHTRA",
        "raipur": "CHHATTISGARH",
        "tamilnadu": "TAMIL NADU",
        "up": "UTTAR PRADESH",
        "uttranchal": "UTTARAKHAND",
        "west delhi": "DELHI",
    },
    # Placeholder values treated as a missing state.
    "state_junk": {
        "**": "UNKNOWN",
        "***": "UNKNOWN",
    },
    # Lowercase campaign flag -> canonical use case.
    "use_case_alias": {
        "bkt x bot": "BKT X",
        "bucket_x": "BUCKET_X",
        "gen-ai-bot": "GEN AI BOT",
        "pd": "PDM",
        "pd gen ai bot": "PDM",
        "pdm": "PDM",
        "pdm gen ai bot": "PDM",
        "pnpa": "PRE DUE",
        "pre due": "PRE DUE",
        "pre-due": "PRE DUE",
        "pre_due": "PRE DUE",
        "predue": "PRE DUE",
    },
    # Placeholder values treated as a missing use case (case-sensitive).
    "use_case_junk": {
        "**": "UNKNOWN",
        "***": "UNKNOWN",
        "2": "UNKNOWN",
        "abc": "UNKNOWN",
    },
}
