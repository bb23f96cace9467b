SELECT true AS match_each_other
