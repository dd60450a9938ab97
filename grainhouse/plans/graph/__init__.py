"""Property graph of games, players and teams, plus player, actor and user networks."""
