"""The textbook example of seven critics and six films (Segaran, 2007). None means unrated."""

from tests.support import make_df

FILMS = ("Lady", "Snakes", "Luck", "Superman", "Dupree", "Night")
RATINGS_BY_CRITIC = {
    "Lisa": (2.5, 3.5, 3.0, 3.5, 2.5, 3.0),
    "Gene": (3.0, 3.5, 1.5, 5.0, 3.5, 3.0),
    "Michael": (2.5, 3.0, None, 3.5, None, 4.0),
    "Claudia": (None, 3.5, 3.0, 4.0, 2.5, 4.5),
    "Mick": (3.0, 4.0, 2.0, 3.0, 2.0, 3.0),
    "Jack": (3.0, 4.0, None, 5.0, 3.5, 3.0),
    "Toby": (None, 4.5, None, 4.0, 1.0, None),
}


def make_critics_df(spark):
    rows = [
        (critic, film, rating)
        for critic, ratings in RATINGS_BY_CRITIC.items()
        for film, rating in zip(FILMS, ratings)
        if rating
    ]
    return make_df(spark, rows, "user_id string, item_id string, rating double")
