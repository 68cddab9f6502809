"""Standard sections and the rules for normalizing editorial section names."""

OTHER = "Other"

# (substring, standard section) rules for lowercase section names. The first match wins,
# even inside a word, so 'news review' maps to News and 'lifestyle' to Life.
CATALOGUE_RULES = (
    ("news", "News"),
    ("front", "News"),
    ("business", "Business"),
    ("life", "Life"),
    ("mindgames", "Mindgames"),
    ("opinion", "Opinion"),
    ("sport", "Sport"),
    ("comment", "Comment"),
    ("arts", "Arts"),
    ("culture", "Culture"),
    ("driving", "Driving"),
    ("home", "Home"),
    ("magazine", "Magazine"),
    ("money", "Money"),
    ("news review", "News_review"),
    ("puzzles", "Puzzles"),
    ("register", "Register"),
    ("saturday review", "Saturday_review"),
    ("style", "Style"),
    ("the game", "The_game"),
    ("plus", "Plus"),
    ("pullout", "Pullout"),
    ("weekend", "Weekend"),
    ("world", "World"),
    ("travel", "Travel"),
    ("scotland", "Scotland"),
    ("ireland", "Ireland"),
    ("law", "Law"),
)

# In the tablet editions, 'front' does not map to News.
TABLET_RULES = tuple(rule for rule in CATALOGUE_RULES if rule[0] != "front")

SECTIONS = (*dict.fromkeys(section for _, section in CATALOGUE_RULES), OTHER)

# Sections whose count column name is abbreviated.
_SHORT_NAMES = {"Business": "biz", "Mindgames": "mg", "Saturday_review": "sat_review"}

SECTION_COLUMNS = {
    section: f"{_SHORT_NAMES.get(section, section.lower())}_articles"
    for section in SECTIONS
}
