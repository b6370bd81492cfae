"""The poll's jobs as lazy DataFrame plans: ballots to votes, the catalogue,
the album leaderboard, voter profiles and the analyses built on them."""
