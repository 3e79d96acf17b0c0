"""A small table of URLs labelled by what their host offers, to train the URL model.

The hosts are made up. A host is labelled ``block`` if its name offers
gambling, pills, adult content, fast money, pirated or fake goods, spam or
tracking, and ``allow`` otherwise. Endings, subdomains, languages and paths are
dealt to both labels alike, so that only the name tells them apart.
"""

from __future__ import annotations

BLOCKED = """
casino-royal bestcasino casinoslots online-casino poker-win pokerstar slots-win big-win jackpot-city lucky-jackpot
bets-online sportbets free-betting bet-now free-spins roulette-live cheap-viagra pills-shop diet-pills pharma-cheap
cheap-meds buy-pills cialis-cheap weight-loss-pills adult-video adults-only xxx-tube adult-chat sexcams porn-free
hot-singles x-rated payday-loan fast-loans quick-cash easy-money get-rich crypto-double free-iphone free-prize win-prize
claim-prize replica-watch cheap-replica fake-bags cracked-games warez-free keygen-free torrent-free free-download-crack
spam-mail spammer link-farm linkfarm seo-farm content-farm click-farm ads-server ad-click adserver popup-ads track-ads
ads-network tracker-pixel pixel-track click-track malware-drop phish-login verify-account-now
""".split()
ALLOWED = """
city-library openmuseum university physics-notes math-forum history-review world-atlas daily-news morning-post
evening-herald weather-report garden-tips home-cooking bread-recipes mountain-hike river-walks bicycle-repair
train-times airport-info harbour-town village-school childrens-books poetry-corner music-theory piano-lessons
film-review theatre-guide art-history photo-journal travel-diary language-course dictionary grammar-help science-today
astronomy-club birdwatch wildlife-trust forest-care green-energy solar-power health-service hospital-info dental-care
nurse-training law-journal parliament tax-office city-council fire-brigade police-report job-centre software-docs
python-guide linux-help code-review data-tables web-standards hardware-test chess-club football-news tennis-court
swim-team running-group family-tree old-maps furniture-shop shoe-store flower-market farmers-market coffee-house
tea-room hotel-guide camping-site car-repair insurance-info bank-branch london berlin madrid vienna oslo lisbon
warsaw dublin athens helsinki zurich bristol hamburg valencia lyon anderson bennett carter douglas ellison fletcher
gardner hudson jefferson keller lambert morrison nelson owens peterson quinn richards sullivan thompson underwood
vaughan whitfield yorke oak-tree willow maple juniper heather lavender copper silver marble granite lantern anchor
compass kettle blanket ladder hammer window pencil saddle thunder meadow island valley northern southern western
eastern morning winter summer autumn brothers partners studio workshop collective
""".split()
ENDINGS = ("example.com", "example.org", "example.net", "com", "org", "net", "de")
SUBDOMAINS = ("", "www.", "m.", "blog.", "")
PATHS = ("/", "/en/4821", "/de/77.html", "/fr/1203/", "/es/590?page=2", "/index.html", "/en/31#top", "/about", "/de/6402", "/fr/9.html", "/es/2750/")


def labelled_urls() -> list[tuple[str, str]]:
    """Pairs of URL and verdict, three URLs per host name."""
    return [(f"https://{SUBDOMAINS[at % len(SUBDOMAINS)]}{name}.{ENDINGS[at % len(ENDINGS)]}{PATHS[at % len(PATHS)]}", verdict)
            for names, verdict in ((BLOCKED, "block"), (ALLOWED, "allow"))
            for at, name in enumerate(names * 3)]
