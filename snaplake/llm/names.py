"""Reference data for personal names."""

# Common given names by script and gender, excluding names that are also ordinary words.
_RAW_GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Catherine Charlotte Claudia Elena Elizabeth Emily Emma
        Françoise Gabriela Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa
        Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula""",
    (
        "Latin",
        "male",
    ): """Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David Edward Francisco
        François George Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel
        Nicolas Paul Pedro Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
GIVEN_NAMES = {group: names.split() for group, names in _RAW_GIVEN_NAMES.items()}

# Honorifics that precede a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Gendered surname suffixes, mapping the feminine form to the masculine form.
GENDERED_ENDINGS = {
    "eva": "ev",
    "ova": "ov",
    "ska": "ski",
    "ева": "ев",
    "ина": "ин",
    "ова": "ов",
    "ская": "ский",
    "ου": "ος",
}
