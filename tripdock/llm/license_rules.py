"""Detection rules for software, content and data licences.

Patterns match whole words in normalised text: lower-cased, stripped of punctuation and separated
by single spaces. For example, "Apache-2.0" becomes "apache 2 0". Every match of a pattern must
contain the rule's keyword as a whole word.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence detection rule. ``priority`` is also the match confidence, as a percentage."""

    priority: int
    label: str
    keyword: str
    pattern: str


def _parse_rules(priority: int, table: str) -> tuple[LicenseRule, ...]:
    """Parse one rule per line, given as a whitespace-separated label, keyword and pattern.

    In a pattern, LICENSE expands to both spellings and VERSION to an optional version prefix.
    """
    table = table.replace("LICENSE", "licen[cs]e").replace(
        "VERSION ", "(?:version |ver |v ?)?"
    )
    return tuple(
        LicenseRule(priority, *line.split(maxsplit=2))
        for line in table.strip().splitlines()
    )


# Sentences from the licence texts and from their standard headers.
LICENSE_TEXT_RULES = _parse_rules(
    95,
    r"""
    mit          hereby        permission is hereby granted free of charge to any person obtaining a copy of this software
    mit          substantial   this permission notice shall be included in all copies or substantial portions
    mit          sublicense    merge publish distribute sublicense and or sell copies of the software
    x11          consortium    the name of the x consortium shall not be used in advertising
    apache       asf           licensed to the apache software foundation asf under one or more
    apache       reproduction  terms and conditions for use reproduction and distribution
    bsd          binary        redistribution and use in source and binary forms with or without modification
    bsd          retain        redistributions of source code must retain the above copyright notice
    bsd          reproduce     redistributions in binary form must reproduce the above copyright notice
    bsd          endorse       names of its contributors may be used to endorse or promote products
    bsd          advertising   all advertising materials mentioning features or use of this software
    isc          fee           distribute this software for any purpose with or without fee is hereby granted
    zlib         origin        the origin of this software must not be misrepresented
    zlib         altered       altered source versions must be plainly marked as such
    boost        organization  granted free of charge to any person or organization obtaining a copy
    unlicense    unencumbered  this is free and unencumbered software released into the public domain
    unlicense    compile       anyone is free to copy modify publish use compile sell or distribute
    gpl          copyleft      gnu general public LICENSE is a free copyleft LICENSE
    agpl         affero        affero general public LICENSE is a free copyleft LICENSE
    agpl         remote        remote network interaction use with the gnu general public LICENSE
    lgpl         lesser        this version of the gnu lesser general public LICENSE incorporates the terms
    gfdl         invariant     with no invariant sections (?:with )?no front cover texts
    mpl          mpl           if a copy of the mpl was not distributed with this file
    mpl          secondary     this source code form is incompatible with secondary LICENSEs
    epl          eclipse       accompanying program is provided under the terms of this eclipse public LICENSE
    cddl         cddl          include this cddl header in each file
    postgresql   agreement     for any purpose without fee and without a written agreement is hereby granted
    ofl          font          neither the font software nor any of its individual components
    json         evil          the software shall be used for good not evil
    beerware     beer          you can buy me a beer in return
    fsfap        royalty       are permitted in any medium without royalty provided the copyright notice
    cc0          waived        has waived all copyright and related or neighbou?ring rights
    cc0          dedicated     dedicated all copyright and related and neighbou?ring rights
    python       psf           this LICENSE agreement is between the python software foundation psf
    openssl      openssl       includes software developed by the openssl project
    php          php           this product includes php(?: software)? freely available from
    blessing     blessing      in place of a legal notice here is a blessing
    """,
)

# SPDX identifiers and licence URLs.
REFERENCE_RULES = _parse_rules(
    90,
    r"""
    mit          spdx             spdx LICENSE identifier mit(?: 0)?
    apache       spdx             spdx LICENSE identifier apache \d \d
    gpl          spdx             spdx LICENSE identifier gpl \d \d(?: only| or later)?
    lgpl         spdx             spdx LICENSE identifier lgpl \d \d(?: only| or later)?
    agpl         spdx             spdx LICENSE identifier agpl \d \d(?: only| or later)?
    bsd          spdx             spdx LICENSE identifier (?:0bsd|bsd \d clause)
    isc          spdx             spdx LICENSE identifier isc
    mpl          spdx             spdx LICENSE identifier mpl \d \d
    epl          spdx             spdx LICENSE identifier epl \d \d
    zlib         spdx             spdx LICENSE identifier zlib
    boost        spdx             spdx LICENSE identifier bsl 1 0
    unlicense    spdx             spdx LICENSE identifier unlicense
    postgresql   spdx             spdx LICENSE identifier postgresql
    python       spdx             spdx LICENSE identifier (?:python|psf) 2 0
    ncsa         spdx             spdx LICENSE identifier ncsa
    x11          spdx             spdx LICENSE identifier x11
    mit          opensource       opensource org LICENSEs? mit(?: LICENSE)?
    bsd          opensource       opensource org LICENSEs? bsd(?: \d clause| LICENSE)
    isc          opensource       opensource org LICENSEs? isc
    mit          choosealicense   choosealicense com LICENSEs mit
    apache       apache           apache org LICENSEs(?: LICENSE \d \d)?
    gpl          gnu              gnu org (?:copyleft|LICENSEs(?: old LICENSEs)?) gpl
    lgpl         gnu              gnu org (?:copyleft lesser|LICENSEs(?: old LICENSEs)? lgpl)
    agpl         gnu              gnu org LICENSEs agpl
    gfdl         gnu              gnu org (?:copyleft|LICENSEs) fdl
    mpl          mozilla          mozilla org (?:en us )?mpl
    epl          eclipse          eclipse org legal epl
    edl          eclipse          eclipse org org documents edl
    boost        boost            boost org LICENSE 1 0 txt
    unlicense    unlicense        unlicense org
    ofl          sil              scripts sil org ofl
    artistic     perlfoundation   perlfoundation org artistic LICENSE
    php          php              php net LICENSE
    wtfpl        wtfpl            wtfpl net
    cc-by        creativecommons  creativecommons org LICENSEs by \d \d
    cc-by-sa     creativecommons  creativecommons org LICENSEs by sa
    cc-by-nd     creativecommons  creativecommons org LICENSEs by nd
    cc-by-nc     creativecommons  creativecommons org LICENSEs by nc
    cc-by-nc-sa  creativecommons  creativecommons org LICENSEs by nc sa
    cc-by-nc-nd  creativecommons  creativecommons org LICENSEs by nc nd
    cc0          creativecommons  creativecommons org publicdomain zero
    public-domain creativecommons creativecommons org publicdomain mark
    odbl         opendatacommons  opendatacommons org LICENSEs odbl
    odc-by       opendatacommons  opendatacommons org LICENSEs by
    pddl         opendatacommons  opendatacommons org LICENSEs pddl
    ogl          nationalarchives nationalarchives gov uk doc open government LICENSE
    """,
)

# Full licence names. When one match contains another, the longer match takes precedence.
NAME_RULES = _parse_rules(
    80,
    r"""
    mit          mit           (?:released|licen[cs]ed|distributed|available) under (?:the |an )?mit(?: LICENSE)?
    mit          licence       mit licence
    mit          expat         (?:mit )?expat LICENSE
    mit          mit           mit (?:style LICENSE|no attribution|licen[cs]ed)
    x11          x11           (?:mit )?x11 LICENSE
    apache       apache        apache (?:software )?LICENSE VERSION [12](?: [01])?
    apache       apache        apache VERSION [12](?: [01])? LICENSEd?
    apache       apache        apache (?:software LICENSE|licence)
    gpl          general       gnu general public LICENSE(?: VERSION [123])?
    gpl          general       general public (?:licence|LICENSE VERSION [123])
    gpl          gnu           gnu public LICENSE
    lgpl         lesser        (?:gnu )?lesser (?:gnu )?(?:general )?public LICENSE(?: VERSION [123])?
    lgpl         library       (?:gnu )?library general public LICENSE(?: VERSION [123])?
    lgpl         lesser        (?:gnu )?lesser gpl
    agpl         affero        (?:gnu )?affero (?:gnu )?(?:general )?public LICENSE(?: VERSION [123])?
    agpl         affero        (?:gnu )?affero gpl
    gfdl         documentation (?:gnu )?free documentation LICENSE
    bsd          bsd           (?:new |modified |revised |simplified |original )?bsd (?:style )?LICENSEd?
    bsd          clause        (?:[0-4]|zero|two|three|four) clause bsd
    bsd          clause        bsd (?:[0-4]|zero|two|three|four) clause
    bsd          freebsd       freebsd LICENSE
    isc          isc           isc LICENSEd?
    mpl          mozilla       mozilla public LICENSE
    npl          netscape      netscape public LICENSE
    epl          eclipse       eclipse public LICENSE
    edl          eclipse       eclipse distribution LICENSE
    cpl          common        common public LICENSE
    cpal         attribution   common public attribution LICENSE
    cddl         distribution  common development and distribution LICENSE
    eupl         european      european union public LICENSE
    cecill       cecill        (?:LICENSE cecill(?: [bc])?|cecill(?: [bc])?(?: free software)? LICENSE)
    artistic     artistic      (?:perl |clarified )artistic LICENSE
    artistic     artistic      artistic LICENSE VERSION [12] 0
    artistic     perl          under the same terms as perl(?: 5)? itself
    afl          academic      academic free LICENSE
    osl          software      open software LICENSE
    ecl          educational   educational community LICENSE
    boost        boost         boost software LICENSE
    zlib         zlib          zlib(?: libpng)? LICENSE
    libpng       libpng        libpng LICENSE
    python       python        python software foundation LICENSE
    php          php           php LICENSE
    ruby         ruby          ruby(?: s)? LICENSE
    vim          vim           vim LICENSE
    openssl      openssl       openssl LICENSE
    openldap     openldap      openldap public LICENSE
    postgresql   postgresql    postgresql LICENSE
    ncsa         ncsa          (?:university of illinois )?ncsa open source LICENSE
    ms-pl        microsoft     microsoft (?:public|permissive) LICENSE
    ms-rl        microsoft     microsoft reciprocal LICENSE
    apsl         apple         apple public source LICENSE
    ipl          ibm           ibm public LICENSE
    spl          sun           sun public LICENSE
    lpl          lucent        lucent public LICENSE
    qpl          q             q public LICENSE
    rpl          reciprocal    reciprocal public LICENSE
    zpl          zope          zope public LICENSE
    lppl         latex         latex project public LICENSE
    upl          permissive    universal permissive LICENSE
    mulan        mulan         mulan (?:permissive software LICENSE|psl)
    blueoak      oak           blue oak model LICENSE
    nosa         nasa          nasa open source agreement
    sleepycat    sleepycat     sleepycat (?:public )?LICENSE
    w3c          w3c           w3c (?:software (?:and document )?(?:notice and )?|document )LICENSE
    unicode      unicode       unicode (?:inc )?LICENSE
    ofl          font          (?:sil )?open font LICENSE
    ufl          ubuntu        ubuntu font LICENSE
    cern-ohl     cern          cern open hardware LICENSE
    beerware     beer          beer ware LICENSE
    unlicense    unlicense     (?:under )?the unlicense
    sspl         server        server side public LICENSE
    busl         business      business source LICENSE
    elastic      elastic       elastic LICENSE
    fsl          functional    functional source LICENSE
    polyform     polyform      polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)
    commons-clause commons     commons clause (?:LICENSE condition|restriction)
    hippocratic  hippocratic   hippocratic LICENSE
    rail         responsible   responsible ai LICENSEs?
    odbl         database      (?:open data commons )?open database LICENSE
    odc-by       commons       open data commons attribution LICENSE
    pddl         dedication    public domain dedication (?:and )?LICENSE
    cdla         community     community data LICENSE agreement
    ogl          government    open government LICENSE
    etalab       ouverte       licence ouverte
    dl-de        datenlizenz   datenlizenz deutschland
    opl          publication   open publication LICENSE
    fal          art           (?:free art LICENSE|licence art libre)
    cc0          commons       creative commons (?:zero|cc0)(?: 1 0)?(?: universal)?(?: public domain dedication)?
    cc0          cc0           cc0(?: 1 0)?(?: universal)? public domain dedication
    cc-by        commons       creative commons attribution
    cc-by-sa     attribution   (?:creative commons )?attribution share ?alike
    cc-by-nd     attribution   (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
    cc-by-nc     attribution   (?:creative commons )?attribution non ?commercial
    cc-by-nc-sa  attribution   (?:creative commons )?attribution non ?commercial share ?alike
    cc-by-nc-nd  attribution   (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
    cc-by        namensnennung creative commons namensnennung
    cc-by-sa     namensnennung (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
    cc-by-nc     namensnennung (?:creative commons )?namensnennung nicht ?kommerziell
    cc-by-sa     partage       (?:creative commons )?attribution partage dans les mêmes conditions
    cc-by-nc     commerciale   (?:creative commons )?attribution pas d(?: |’)utilisation commerciale
    cc-by        atribución    creative commons atribución
    cc-by-sa     atribución    (?:creative commons )?atribución compartir ?igual
    cc-by-nc     atribución    (?:creative commons )?atribución no ?comercial
    cc-by        cc            cc by \d \d
    cc-by-sa     cc            cc by sa
    cc-by-nd     cc            cc by nd
    cc-by-nc     cc            cc by nc
    cc-by-nc-sa  cc            cc by nc sa
    cc-by-nc-nd  cc            cc by nc nd
    """,
)

# Unqualified names of the three most common licences.
BASE_PHRASE_RULES = _parse_rules(
    70,
    """
    mit          mit           mit license
    apache       apache        apache license
    gpl          general       general public license
    """,
)

# Abbreviations, and statements that reserve or waive rights without naming a licence.
MENTION_RULES = _parse_rules(
    50,
    r"""
    gpl          gpl           (?:gnu gpl|under (?:the )?gpl|gpl (?:VERSION [123]|LICENSEd?))
    gpl          gplv2         gplv2
    gpl          gplv3         gplv3
    lgpl         lgpl          lgpl
    lgpl         lgplv2        lgplv2
    lgpl         lgplv3        lgplv3
    agpl         agpl          agpl
    agpl         agplv3        agplv3
    gfdl         gfdl          gfdl
    gfdl         fdl           gnu fdl
    mit          mit           LICENSE mit
    apache       apache        (?:LICENSE|under|under the) apache VERSION 2(?: 0)?
    bsd          bsd           LICENSE bsd
    isc          isc           LICENSE isc
    mpl          mpl           mpl VERSION [12] [01]
    epl          epl           epl VERSION [12] 0
    eupl         eupl          eupl
    cddl         cddl          cddl (?:VERSION 1 [01]|LICENSE)
    sspl         sspl          sspl
    busl         busl          busl 1 1
    lppl         lppl          lppl
    ofl          ofl           (?:sil ofl|ofl 1 [01])
    odbl         odbl          odbl
    odc-by       odc           odc by
    wtfpl        wtfpl         wtfpl
    beerware     beerware      beerware
    rail         openrail      openrail
    cc0          cc0           cc0
    cc-by        cc            (?:under (?:a |the )?cc by|cc by LICENSE)
    cc           commons       (?:creative commons LICENSE|licen[cs]ia creative commons|LICENSE creative commons)
    public-domain domain       (?:released|placed|dedicated|donated) (?:in|into|to) the public domain
    public-domain domain       this (?:work|file|code|software|text|image) is in the public domain
    public-domain domain       public domain mark
    public-domain restrictions no known copyright restrictions
    public-domain gemeinfrei   (?:werk|text|bild) ist gemeinfrei
    proprietary  reserved      all rights (?:are )?reserved
    proprietary  vorbehalten   alle rechte vorbehalten
    proprietary  droits        tous droits r(?:é|e)serv(?:é|e)s
    proprietary  reservados    todos (?:los derechos|os direitos) reservados
    proprietary  riservati     tutti i diritti (?:sono )?riservati
    proprietary  voorbehouden  alle rechten voorbehouden
    proprietary  confidential  (?:proprietary and confidential|confidential and proprietary)
    proprietary  prohibited    unauthori[sz]ed (?:copying|reproduction|distribution)(?: \S+){0,10}? prohibited
    proprietary  reproduced    no part of this (?:\S+ ){1,3}may be reproduced
    proprietary  redistributed may not be published broadcast rewritten or redistributed
    proprietary  agreement     end user LICENSE agreement
    noncommercial commercial   for (?:personal (?:and )?)?non commercial (?:use|purposes) only
    noncommercial commercial   not (?:licensed )?for commercial use
    noncommercial research     for (?:academic )?research (?:use|purposes) only
    """,
)

RULES = (
    *LICENSE_TEXT_RULES,
    *REFERENCE_RULES,
    *NAME_RULES,
    *BASE_PHRASE_RULES,
    *MENTION_RULES,
)
