"""Labelled example URLs, from which the URL model learns what junk looks like.

The table is made by hand.  Junk stands for gambling, pills, adult content,
quick money, replicas, pirated software, advertising trackers, spam and link farms.  Every host comes with
the same kinds of paths, language folders among them, so that only words that
mark junk count and not a page's language or number.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

JUNK_HOSTS = """
casino-royal online-casino casinobonus best-casino vip-casino casino-spins win-casino
slots-win free-slots megaslots jackpot-city jackpotwin poker-stars-bonus pokerbonus
poker-win roulette-win lucky-spins free-spins betting-tips sports-bets bets-online
bet-now live-betting free-bet-club best-bets bingo-win lottery-winner lotto-win big-win
win-prizes win-cash free-prizes cheap-meds cheap-viagra buy-viagra viagra-online
cialis-cheap pills-online diet-pills buy-pills pillshop weight-loss-pills
online-pharmacy-cheap discount-pharmacy no-prescription-meds cheap-drugs buy-steroids
xxx-videos free-xxx hot-xxx porn-tube free-porn pornhd sexcams live-sex-cams
sex-dating adult-dating adult-cams hot-singles singles-tonight escort-girls nude-pics
payday-loans fast-loans quick-loans instant-loan easy-cash fast-cash get-rich-quick
make-money-fast earn-money-now crypto-profit bitcoin-doubler forex-profit free-money
replica-watches cheap-replica fake-rolex replica-bags cheap-rolex cheap-handbags
free-iphone free-giftcards claim-prize free-download-crack crack-keygen serial-keys
warez-download keygen-free torrent-crack free-followers buy-followers buy-likes
cheap-seo-links buy-backlinks click-here-now hot-deals-now miracle-cure
casino-slots poker-casino royal-slots bets-casino free-casino-bonus bet-win betwin-bonus
jackpot-slots roulette-casino lottery-jackpot win-jackpot spins-bonus prize-lottery
pharmacy-pills cheap-pharmacy viagra-cialis cialis-pills cheap-steroids online-meds
adult-porn adult-videos xxx-adult porn-xxx sex-videos hot-sex adult-sex escort-sex
dating-singles cams-xxx nude-cams cash-loans payday-cash online-loans quick-cash
bitcoin-profit crypto-money forex-money money-now replica-rolex replica-handbags
warez-crack keygen-serial warez-keygen free-warez torrent-warez free-prize-iphone
adserver ads-server ads-network ad-tracker click-tracker tracker-ads banner-ads
popup-ads ads-click adclicks clicktrack track-clicks tracking-pixel pixel-track
spam-links spam-blog blogspam spam-network spam-mail mass-spam link-farm linkfarm
content-farm like-farm click-farm backlinks-farm seo-spam seo-backlinks
""".split()

CLEAN_HOSTS = """
library museum cityhall university science-news history garden-club cooking recipes
weather daily-news evening-post local-paper travel-notes mountain-hikes birdwatch
chess-club school-board physics-dept mathworld biology-lab openarchive encyclopedia
dictionary grammar-help translation poetry novels bookshop publisher journal research
health-ministry hospital clinic pharmacy-board medicine-today nursing dentist parliament
courts tax-office post-office railway airport harbour bus-times bicycle motor-show
engineering software docs developer python-notes database-guide linux-users opensource
forum questions answers photo-album gallery theatre cinema film-review music-school
orchestra radio television podcast football-club tennis athletics swimming sailing
running-club farm-market bakery coffee restaurant hotel camping furniture carpentry
plumbing electricity architecture design painting pottery knitting sewing fashion-history
family-tree parenting kindergarten pets dogs-home cat-care veterinary forest river
climate geology astronomy observatory energy recycling charity church monastery
economy bank savings insurance pension statistics census law-review notary jobs
training apprentices student-union alumni conference workshop festival calendar maps
notes thoughts essays letters diary stories ideas people places words things other
thehouse another weather-station nation station motion lesson ending hearing reading
writing thinking thanksgiving whatsnew bathhouse mathclub earth health faith youth
north south method author truth father mother brother leather feather within without
thinkers athena gather rather cloth growth wealth strength lighthouse warmth that-place
the-hat hathaway thatched thelma thyme thirty thistle threshold throne together weekend winter summer harvest northern eastern western
unternehmen zeitung verein schule gemeinde wissenschaft geschichte bibliothek rathaus
mairie journal-local bibliotheque cuisine voyages histoire ecole ayuntamiento noticias
biblioteca escuela cocina viajes historia universidad
""".split()

JUNK_PATHS = """
/casino/bonus /free-spins /online-casino.html /bets/today /poker/win-big /buy-viagra
/cheap-pills/order /xxx/videos /porn/free.html /sex-cams/live /payday-loans/apply
/fast-cash /replica-watches/sale /crack/keygen.zip /win-a-prize /free-iphone
""".split()

CLEAN_PATHS = """
/about /contact.html /archive/spring /articles/water /blog/first-steps /docs/install
/events/today /help /images/bridge /lessons/reading /members /opening-hours /order/books
/products/lamps /search /videos/lecture
""".split()

_PARTS = ("", "www.", "blog.", "m.", "shop.")
_ENDINGS = ("com", "net", "org", "info", "example.com", "example.net", "example.org")
_FOLDERS = ("en", "de", "fr", "es", "it", "news", "p", "post")


def labelled_examples() -> list[tuple[str, str]]:
    """(url, verdict): four pages of each host, and each path on four clean
    hosts."""
    out = []

    def add(name: str, path: str, verdict: str, k: int) -> None:
        number = zlib.crc32(f"{name} {path} {k}".encode())
        host = f"{_PARTS[number % 5]}{name}.{_ENDINGS[number // 5 % 7]}"
        page = path or (f"/{_FOLDERS[number // 35 % 8]}/{number // 280 % 10_000}"
                        f"{('', '/', '.html')[number % 3]}")
        out.append((f"https://{host}{page}", verdict))

    for names, verdict in ((JUNK_HOSTS, "block"), (CLEAN_HOSTS, "allow")):
        for name in names:
            for k in range(4):
                add(name, "", verdict, k)
    for paths, verdict in ((JUNK_PATHS, "block"), (CLEAN_PATHS, "allow")):
        for at, path in enumerate(paths):
            for k in range(4):
                add(CLEAN_HOSTS[(17 * at + 5 * k) % len(CLEAN_HOSTS)], path, verdict, k)
    return out


def example_urls(spark: SparkSession) -> DataFrame:
    """The table as (url, verdict)."""
    return spark.createDataFrame(labelled_examples(), "url string, verdict string")
