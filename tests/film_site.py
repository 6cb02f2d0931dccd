"""Synthetic film site responses, built as rows of the crawler's tables."""

import json

BASE_URL = "https://films.example"


def film_url(film_id):
    return f"{BASE_URL}/subject/{film_id}/"


def person_url(user_id):
    return f"{BASE_URL}/people/{user_id}/"


def listing(fetch_id, *film_ids, start=0, title="Film"):
    data = [
        {"id": film_id, "title": f"{title} {film_id}", "url": film_url(film_id)}
        for film_id in film_ids
    ]
    return (
        fetch_id,
        f"{BASE_URL}/search?tags=t&start={start}",
        None,
        json.dumps({"data": data}),
    )


def film_page(fetch_id, film_id, year, *commenters):
    comments = "".join(
        f'<div class=comment-item><b class=comment-info><a href="{person_url(user_id)}"></a></b></div>'
        for user_id in commenters
    )
    html = f'<i class=year>({year})</i><b property="v:average">7.5</b>{comments}'
    return fetch_id, film_url(film_id), None, html


def profile_page(fetch_id, user_id, name):
    return fetch_id, person_url(user_id), None, f"<div class=info><h1>{name}</h1></div>"


def list_page(fetch_id, user_id, list_type, start, ratings, total=None):
    entries = "".join(
        f"<li id=list{film_id}><i class=rating{rating}-t></i>"
        for film_id, rating in ratings.items()
    )
    pager = f"<b class=thispage data-total-page={total}></b>" if total else ""
    url = f"{person_url(user_id)}{list_type}?start={start}"
    return fetch_id, url, None, f"<ul>{entries}</ul>{pager}"
