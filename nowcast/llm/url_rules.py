"""Words in addresses of advertising, gambling, adult and spam pages."""

#: Words in host names that stand together, joined by hyphens. Everyday words count only beside one
#: of the words in the second place, anywhere in host or path.
HOSTS = [
    # advertising and tracking
    ("ads", ""), ("adserver", ""), ("adservice", ""), ("adserv", ""), ("adclick", ""), ("adnetwork", ""), ("adsystem", ""),
    ("adtech", ""), ("doubleclick", ""), ("googlesyndication", ""), ("taboola", ""), ("outbrain", ""), ("popads", ""), ("popunder", ""),
    ("clickbank", ""), ("advertising", "banner click network pixel server"), ("tracker", "ad ads click pixel"), ("banners", "ad ads click"),
    # gambling
    ("casino", ""), ("casinos", ""), ("betting", ""), ("sportsbook", ""), ("blackjack", ""),
    ("bet", "bonus casino free odds online sports"), ("bets", "bonus casino free odds online sports"), ("bookmaker", "bonus odds online"),
    ("gambling", "bonus casino online slots"), ("jackpot", "bonus casino online slots win"), ("poker", "bonus casino holdem online room rooms"),
    ("roulette", "bonus casino online"), ("slots", "bonus casino jackpot spin spins vegas"),
    # adult
    ("porn", ""), ("porno", ""), ("xxx", ""), ("camgirls", ""), ("hentai", ""), ("milf", ""),
    ("adult", "cam cams chat dating film films toys video videos x xxx"), ("sex", "cam cams chat dating tube video videos xxx"),
    ("sexy", "cam cams chat girls"), ("nude", "cam cams celebs girls leaked"), ("nudes", "cam cams celebs girls leaked"), ("escorts", "agency girls vip"),
    # spam
    ("viagra", ""), ("cialis", ""), ("levitra", ""), ("replica-watches", ""), ("payday-loan", ""), ("payday-loans", ""), ("warez", ""),
    ("essay-writing", "buy cheap order"), ("get-rich", "fast quick"), ("keygen", "crack cracks serial serials warez"),
    ("pills", "buy cheap diet discount order"), ("spam", "bulk farm mailer seo"),
]
#: Words that stand together in paths.
PATHS = [
    "adserver", "adclick", "banner-ads", "popunder", "sponsored-content", "affiliate-link", "online-casino", "casino-bonus",
    "free-spins", "online-poker", "betting-tips", "free-bets", "sports-betting", "free-porn", "porn-video", "porn-videos", "xxx-video",
    "xxx-videos", "sex-cam", "sex-video", "sex-videos", "buy-viagra", "buy-cialis", "cheap-viagra", "cheap-pills", "payday-loan",
    "payday-loans", "replica-watches", "free-warez", "crack-keygen", "serial-keygen", "keygen-download",
]
