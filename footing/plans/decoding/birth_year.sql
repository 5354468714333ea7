SELECT email, birthYear FROM profile_saves
