"""Common personal names by script, used both to detect names and to generate surrogates."""

# Given names, by script and gender.
GIVEN_NAMES = {
    "LATIN": {
        "female": """
            Alice Amanda Amelia Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena
            Elizabeth Emily Emma Fatima Francesca Hannah Helen Isabel Jane Jennifer Jessica Julia
            Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary Monika Nancy Nathalie Olivia
            Patricia Priya Rachel Rebecca Sabine Sandra Sarah Sofia Sophie Susan Ursula
        """.split(),
        "male": """
            Ahmed Alejandro Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel
            David Diego Edward Francisco François George Giovanni Hans Henry Jacques James Javier
            John Joseph José Juan Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas
            Paul Pedro Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang
        """.split(),
    },
    "CYRILLIC": {
        "female": """
            Анастасия Анна Валентина Галина Дарья Екатерина Елена Ирина Ксения Людмила Марина Мария
            Наталья Ольга Светлана Татьяна Юлия
        """.split(),
        "male": """
            Александр Алексей Андрей Борис Виктор Владимир Дмитрий Евгений Иван Игорь Максим Михаил
            Николай Олег Павел Сергей Юрий
        """.split(),
    },
    "GREEK": {
        "female": """
            Αγγελική Αικατερίνη Αναστασία Βασιλική Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα
            Μαρία Σοφία
        """.split(),
        "male": """
            Αθανάσιος Αλέξανδρος Αντώνιος Βασίλειος Γεώργιος Δημήτριος Ευάγγελος Ιωάννης
            Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος
        """.split(),
    },
}

# Family names are built from a stem and a masculine suffix.
FAMILY_STEMS = {
    "LATIN": """
        Alder Ash Black Brad Brook Cal Dun Fair Gar Hal Hart Kings Lang Lock Mar Mil Nor Oak Pem Rad
        Red Stan Thorn Wake Wes Whit Win Wood
    """.split(),
    "CYRILLIC": "Бел Волк Гром Зим Карп Лес Мир Мороз Орл Рыб Смол Сокол Тих Чиж".split(),
    "GREEK": "Αλεξ Αντων Βασιλ Γεωργ Δημητρ Θεοδωρ Μαρκ Νικολ Πετρ Σταυρ".split(),
}
FAMILY_ENDINGS = {
    "LATIN": """
        bury by combe croft den field ford ham ley low more ridge ton well wick worth
    """.split(),
    "CYRILLIC": "аков анов ашин ин инский ов овский онов".split(),
    "GREEK": "άκης άκος άτος έλης ίδης όπουλος".split(),
}

# Maps masculine family name suffixes to their feminine forms.
FEMININE_ENDINGS = {
    "ев": "ева",
    "ин": "ина",
    "ов": "ова",
    "ский": "ская",
    "ης": "η",
    "ος": "ου",
}

# Titles that precede a name, by the gender they indicate.
TITLES = {
    "female": "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta госпожа κυρία".split(),
    "male": "Herr Monsieur Mr Señor Sir Sr господин κύριος".split(),
    "any": "Doctor Dr Prof Professor доктор".split(),
}

# Lowercase particles that may appear between the parts of a name.
PARTICLES = "bin da de del den der di dos du la le ten ter van von".split()
