"""Stop word lists. Stop words are frequent in natural prose but rare in menus, tables and keyword lists."""

# Common articles, pronouns, prepositions, conjunctions and auxiliary verbs, by language.
STOP_WORDS_BY_LANGUAGE = {
    "en": """a about after all also an and are as at be been but by can for from had has have he her his i if in into
        is it its more no not of on one or our she so that the their there they this to was we were when which who
        will with would you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich
        im in ist mit nach nicht noch oder sich sie sind über um und von vor war wie wir wird zu zum zur""",
    "fr": """à au aux avec ce ces dans de des du elle en est et il ils je la le les mais ne nous on ou par pas plus
        pour que qui sa se son sont sur un une vous""",
    "es": """a al como con de del el en es esta este la las le lo los más no o para pero por que se si sin su sus un
        una y ya""",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
